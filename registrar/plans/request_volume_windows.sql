-- Distinct requests per channel in tumbling hours of submission time.
WITH f AS (
  SELECT * FROM registration_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
)
SELECT date_trunc('hour', submitted_at) AS window_start, channel, CAST(COUNT(*) AS BIGINT) AS requests
FROM f GROUP BY window_start, channel
