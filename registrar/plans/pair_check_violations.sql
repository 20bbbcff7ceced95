-- Rows that do not start before they end, and courses requiring themselves.
SELECT 'terms' AS table_name, COALESCE(CAST(term_id AS VARCHAR), 'NULL') AS row_ref, 'start_before_end' AS rule, CAST(COUNT(*) AS BIGINT) AS rows FROM terms WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND NOT (start_date < end_date) GROUP BY row_ref
UNION ALL
SELECT 'schedule_sessions' AS table_name, COALESCE(CAST(session_id AS VARCHAR), 'NULL') AS row_ref, 'start_before_end' AS rule, CAST(COUNT(*) AS BIGINT) AS rows FROM schedule_sessions WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND NOT (start_time < end_time) GROUP BY row_ref
UNION ALL
SELECT 'course_prerequisites' AS table_name, concat_ws('|', COALESCE(CAST(course_id AS VARCHAR), 'NULL'), COALESCE(CAST(prereq_course_id AS VARCHAR), 'NULL')) AS row_ref, 'no_self_prerequisite' AS rule, CAST(COUNT(*) AS BIGINT) AS rows FROM course_prerequisites WHERE course_id IS NOT NULL AND prereq_course_id IS NOT NULL AND NOT (course_id <> prereq_course_id) GROUP BY row_ref
