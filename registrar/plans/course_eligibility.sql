-- Courses for which no prerequisite is left to pass, and which are not passed yet.
WITH done AS (
  SELECT DISTINCT e.student_id, o.course_id
  FROM enrollments e JOIN course_offerings o USING (offering_id)
  WHERE e.status = 'completed' AND e.final_grade >= 60
),
rules AS (SELECT DISTINCT course_id, prereq_course_id FROM course_prerequisites),
candidates AS (
  SELECT DISTINCT d.student_id, r.course_id FROM done d JOIN rules r ON r.prereq_course_id = d.course_id
)
SELECT c.student_id, c.course_id, (SELECT count(*) FROM rules r WHERE r.course_id = c.course_id) AS prerequisites
FROM candidates c
WHERE c.student_id IN (SELECT student_id FROM students) AND c.course_id IN (SELECT course_id FROM courses)
  AND NOT EXISTS (SELECT 1 FROM done d WHERE d.student_id = c.student_id AND d.course_id = c.course_id)
  AND NOT EXISTS (
    SELECT 1 FROM rules r WHERE r.course_id = c.course_id AND NOT EXISTS (
      SELECT 1 FROM done d WHERE d.student_id = c.student_id AND d.course_id = r.prereq_course_id))
