-- Pass rates with and without the prerequisite passed in an earlier term.
WITH attempts AS (
  SELECT DISTINCT e.enrollment_id, e.student_id, o.course_id, t.start_date, e.final_grade >= 60 AS passes
  FROM enrollments e JOIN course_offerings o USING (offering_id) JOIN terms t USING (term_id)
  WHERE e.status = 'completed' AND e.final_grade IS NOT NULL AND e.student_id IS NOT NULL
),
rules AS (
  SELECT DISTINCT course_id, prereq_course_id FROM course_prerequisites WHERE course_id <> prereq_course_id
),
judged AS (
  SELECT r.*, a.passes, EXISTS (
    SELECT 1 FROM attempts p WHERE p.student_id = a.student_id AND p.course_id = r.prereq_course_id
      AND p.passes AND p.start_date < a.start_date) AS prepared
  FROM attempts a JOIN rules r USING (course_id)
),
counts AS (
  SELECT course_id, prereq_course_id,
    count(*) FILTER (WHERE prepared) AS n1, count(*) FILTER (WHERE prepared AND passes) AS p1,
    count(*) FILTER (WHERE NOT prepared) AS n0, count(*) FILTER (WHERE NOT prepared AND passes) AS p0
  FROM judged GROUP BY ALL
)
SELECT course_id, prereq_course_id,
  n1 AS prepared_attempts, CASE WHEN n1 > 0 THEN CAST((20000 * p1 + n1) // (2 * n1) / 100.0 AS DECIMAL(5,2)) END AS prepared_pass_pct,
  n0 AS unprepared_attempts, CASE WHEN n0 > 0 THEN CAST((20000 * p0 + n0) // (2 * n0) / 100.0 AS DECIMAL(5,2)) END AS unprepared_pass_pct
FROM counts
