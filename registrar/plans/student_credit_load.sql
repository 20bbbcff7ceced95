-- Offerings and credits each student is enrolled for in the latest term.
WITH lt AS (
  SELECT term_id FROM terms
  ORDER BY start_date DESC NULLS LAST, term_id DESC NULLS LAST LIMIT 1
),
p AS (
  SELECT DISTINCT e.student_id, e.offering_id
  FROM enrollments e WHERE e.status = 'enrolled' AND e.student_id IS NOT NULL
)
SELECT p.student_id, CAST(COUNT(*) AS BIGINT) AS offerings, CAST(SUM(c.credits) AS BIGINT) AS credits
FROM p
JOIN course_offerings o ON o.offering_id = p.offering_id
JOIN lt ON lt.term_id = o.term_id
JOIN courses c ON c.course_id = o.course_id
GROUP BY p.student_id
