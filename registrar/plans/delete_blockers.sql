-- Existing courses, terms and instructors that offerings still refer to.
SELECT 'courses' AS parent_table, CAST(o.course_id AS BIGINT) AS parent_id, CAST(COUNT(*) AS BIGINT) AS blocking_offerings
FROM course_offerings o WHERE o.course_id IN (SELECT course_id FROM courses) GROUP BY o.course_id
UNION ALL
SELECT 'terms', o.term_id, COUNT(*)
FROM course_offerings o WHERE o.term_id IN (SELECT term_id FROM terms) GROUP BY o.term_id
UNION ALL
SELECT 'instructors', o.instructor_id, COUNT(*)
FROM course_offerings o WHERE o.instructor_id IN (SELECT instructor_id FROM instructors) GROUP BY o.instructor_id
