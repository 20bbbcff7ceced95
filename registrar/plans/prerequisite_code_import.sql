-- Resolved handbook edges that are new and not self-requiring.
SELECT DISTINCT c.course_id, p.course_id AS prereq_course_id
FROM prerequisite_codes r
JOIN courses c ON c.course_code = r.course_code
JOIN courses p ON p.course_code = r.prereq_code
WHERE c.course_id <> p.course_id
  AND NOT EXISTS (
    SELECT 1 FROM course_prerequisites e
    WHERE e.course_id = c.course_id AND e.prereq_course_id = p.course_id)
