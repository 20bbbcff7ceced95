-- Grade and status combinations to review, counted per term.
WITH r AS (
  SELECT t.term_id, e.status, e.final_grade
  FROM enrollments e
  LEFT JOIN course_offerings o ON o.offering_id = e.offering_id
  LEFT JOIN terms t ON t.term_id = o.term_id
),
a AS (
  SELECT term_id, 'completed_without_grade' AS anomaly FROM r WHERE status = 'completed' AND final_grade IS NULL
  UNION ALL
  SELECT term_id, 'grade_without_completion' FROM r WHERE final_grade IS NOT NULL AND (status IS NULL OR status <> 'completed')
  UNION ALL
  SELECT term_id, 'grade_out_of_range' FROM r WHERE final_grade < 0 OR final_grade > 100
)
SELECT term_id, anomaly, CAST(COUNT(*) AS BIGINT) AS rows FROM a GROUP BY term_id, anomaly
