-- Credits, capacities and weekdays outside their declared ranges.
SELECT 'courses' AS table_name, 'credits' AS column_name, COALESCE(CAST(course_id AS VARCHAR), 'NULL') AS row_ref, CAST(credits AS INTEGER) AS value FROM courses WHERE credits IS NOT NULL AND (credits < 1 OR credits > 10)
UNION ALL
SELECT 'course_offerings' AS table_name, 'capacity' AS column_name, COALESCE(CAST(offering_id AS VARCHAR), 'NULL') AS row_ref, CAST(capacity AS INTEGER) AS value FROM course_offerings WHERE capacity IS NOT NULL AND (capacity < 1)
UNION ALL
SELECT 'schedule_sessions' AS table_name, 'day_of_week' AS column_name, COALESCE(CAST(session_id AS VARCHAR), 'NULL') AS row_ref, CAST(day_of_week AS INTEGER) AS value FROM schedule_sessions WHERE day_of_week IS NOT NULL AND (day_of_week < 1 OR day_of_week > 7)
