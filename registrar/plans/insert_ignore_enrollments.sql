-- Insert-kind requests whose (offering, student) pair is not enrolled yet.
WITH f AS (
  SELECT * FROM registration_requests WHERE request_kind = 'insert'
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY offering_id, student_id ORDER BY batch_id, request_id) AS rk FROM f
),
w AS (
  SELECT * FROM r
  WHERE offering_id IS NULL OR student_id IS NULL
     OR (rk = 1 AND NOT EXISTS (
         SELECT 1 FROM enrollments e WHERE e.offering_id = r.offering_id AND e.student_id = r.student_id))
)
SELECT request_id,
  CAST((SELECT COALESCE(MAX(enrollment_id), 0) FROM enrollments)
       + row_number() OVER (ORDER BY batch_id, request_id) AS BIGINT) AS enrollment_id,
  offering_id, student_id, status
FROM w
