-- Every student paired with the 2026 Fall offerings of UNI100, skipping pairs already enrolled.
WITH chosen AS (
  SELECT o.offering_id FROM course_offerings o
  JOIN terms t ON t.term_id = o.term_id AND t.name = '2026 Fall'
  JOIN courses c ON c.course_id = o.course_id AND c.course_code IN ('UNI100')
  GROUP BY o.offering_id
),
pairs AS (
  SELECT ch.offering_id, s.student_id
  FROM (SELECT DISTINCT student_id FROM students WHERE student_id IS NOT NULL) s CROSS JOIN chosen ch
  WHERE NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.offering_id = ch.offering_id AND e.student_id = s.student_id)
)
SELECT CAST((SELECT COALESCE(MAX(enrollment_id), 0) FROM enrollments)
            + row_number() OVER (ORDER BY offering_id, student_id) AS BIGINT) AS enrollment_id,
       offering_id, student_id, 'enrolled' AS status, CAST(NULL AS DECIMAL(5,2)) AS final_grade
FROM pairs
