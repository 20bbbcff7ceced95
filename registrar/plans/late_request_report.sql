-- Requests received more than an hour after they were submitted.
WITH f AS (
  SELECT * FROM registration_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
)
SELECT request_id, batch_id, submitted_at, received_at,
  CAST(epoch_us(received_at - submitted_at) // 1000000 AS BIGINT) AS delay_seconds
FROM f WHERE epoch_us(received_at - submitted_at) > 3600000000
