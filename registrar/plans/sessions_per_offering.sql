-- Weekly session rows per non-NULL offering id.
SELECT offering_id, CAST(COUNT(*) AS BIGINT) AS sessions_count
FROM schedule_sessions WHERE offering_id IS NOT NULL
GROUP BY offering_id
