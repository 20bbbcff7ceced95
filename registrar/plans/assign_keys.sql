-- Dense ids for every request after the greatest enrollment_id, by earliest arrival.
WITH f AS (
  SELECT request_id, min(received_at) AS received_at FROM registration_requests GROUP BY request_id
)
SELECT request_id,
  CAST((SELECT COALESCE(MAX(enrollment_id), 0) FROM enrollments)
       + row_number() OVER (ORDER BY received_at, request_id) AS BIGINT) AS new_id
FROM f
