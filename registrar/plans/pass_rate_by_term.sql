-- Pass rate and exact mean grade per course and term.
WITH a AS (
  SELECT o.term_id, o.course_id, c.course_code,
    CAST(COUNT(*) AS BIGINT) AS n,
    CAST(COUNT(*) FILTER (WHERE e.final_grade >= 60) AS BIGINT) AS p,
    CAST(SUM(CAST(e.final_grade * 100 AS BIGINT)) AS BIGINT) AS s
  FROM course_offerings o
  JOIN terms t ON t.term_id = o.term_id
  JOIN courses c ON c.course_id = o.course_id
  JOIN enrollments e ON e.offering_id = o.offering_id
  WHERE e.status = 'completed' AND e.final_grade IS NOT NULL
  GROUP BY o.term_id, o.course_id, c.course_code
)
SELECT term_id, course_id, course_code, n AS completed_count,
  CAST((sign(p * 10000) * ((2 * abs(p * 10000) + n) // (2 * n))) / 100.0 AS DECIMAL(5,2)) AS pass_rate_pct,
  CAST((sign(s) * ((2 * abs(s) + n) // (2 * n))) / 100.0 AS DECIMAL(5,2)) AS avg_grade
FROM a
