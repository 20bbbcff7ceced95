-- Per student: courses completed and passed, credits earned, exact mean grade.
WITH g AS (
  SELECT DISTINCT e.enrollment_id, e.student_id, e.offering_id, e.final_grade
  FROM enrollments e
  WHERE e.status = 'completed' AND e.final_grade IS NOT NULL AND e.student_id IS NOT NULL
),
gc AS (
  SELECT g.student_id, o.course_id, c.credits, g.final_grade
  FROM g JOIN course_offerings o ON o.offering_id = g.offering_id
  JOIN courses c ON c.course_id = o.course_id
),
pc AS (
  SELECT student_id, course_id, max(credits) AS credits, bool_or(final_grade >= 60) AS passed
  FROM gc GROUP BY student_id, course_id
),
a AS (
  SELECT student_id, COUNT(*) AS n, SUM(CAST(final_grade * 100 AS BIGINT)) AS s
  FROM gc GROUP BY student_id
),
b AS (
  SELECT student_id, COUNT(*) AS courses_completed,
    COUNT(*) FILTER (WHERE passed) AS courses_passed,
    COALESCE(SUM(credits) FILTER (WHERE passed), 0) AS credits_earned
  FROM pc GROUP BY student_id
)
SELECT b.student_id,
  CAST(b.courses_completed AS BIGINT) AS courses_completed,
  CAST(b.courses_passed AS BIGINT) AS courses_passed,
  CAST(b.credits_earned AS BIGINT) AS credits_earned,
  CAST((sign(a.s) * ((2 * abs(a.s) + a.n) // (2 * a.n))) / 100.0 AS DECIMAL(5,2)) AS avg_grade
FROM b JOIN a ON a.student_id = b.student_id
