-- Handbook prerequisite rules by code as distinct course id pairs.
SELECT DISTINCT c.course_id, p.course_id AS prereq_course_id
FROM prerequisite_codes r
JOIN courses c ON c.course_code = r.course_code
JOIN courses p ON p.course_code = r.prereq_code
