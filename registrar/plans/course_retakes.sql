-- Students who completed one course more than once, with their best grade.
WITH r AS (
  SELECT DISTINCT e.enrollment_id, e.student_id, e.offering_id, e.final_grade
  FROM enrollments e WHERE e.status = 'completed' AND e.student_id IS NOT NULL
)
SELECT r.student_id, o.course_id, CAST(COUNT(*) AS BIGINT) AS attempts,
  MAX(r.final_grade) AS best_grade,
  COALESCE(MAX(r.final_grade) >= 60, false) AS passed
FROM r JOIN course_offerings o ON o.offering_id = r.offering_id
WHERE o.course_id IS NOT NULL
GROUP BY r.student_id, o.course_id
HAVING COUNT(*) >= 2
