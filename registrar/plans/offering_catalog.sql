-- Offerings whose term and course exist, with term name and course code.
SELECT o.offering_id, o.term_id, t.name AS term, o.course_id, c.course_code
FROM course_offerings o
JOIN terms t ON t.term_id = o.term_id
JOIN courses c ON c.course_id = o.course_id
