-- Primary-key values that are NULL in any part or held by several rows.
SELECT 'students' AS table_name, COALESCE(CAST(student_id AS VARCHAR), 'NULL') AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM students GROUP BY student_id HAVING COUNT(*) > 1 OR bool_or(student_id IS NULL)
UNION ALL
SELECT 'instructors' AS table_name, COALESCE(CAST(instructor_id AS VARCHAR), 'NULL') AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM instructors GROUP BY instructor_id HAVING COUNT(*) > 1 OR bool_or(instructor_id IS NULL)
UNION ALL
SELECT 'courses' AS table_name, COALESCE(CAST(course_id AS VARCHAR), 'NULL') AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM courses GROUP BY course_id HAVING COUNT(*) > 1 OR bool_or(course_id IS NULL)
UNION ALL
SELECT 'terms' AS table_name, COALESCE(CAST(term_id AS VARCHAR), 'NULL') AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM terms GROUP BY term_id HAVING COUNT(*) > 1 OR bool_or(term_id IS NULL)
UNION ALL
SELECT 'course_offerings' AS table_name, COALESCE(CAST(offering_id AS VARCHAR), 'NULL') AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM course_offerings GROUP BY offering_id HAVING COUNT(*) > 1 OR bool_or(offering_id IS NULL)
UNION ALL
SELECT 'schedule_sessions' AS table_name, COALESCE(CAST(session_id AS VARCHAR), 'NULL') AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM schedule_sessions GROUP BY session_id HAVING COUNT(*) > 1 OR bool_or(session_id IS NULL)
UNION ALL
SELECT 'enrollments' AS table_name, COALESCE(CAST(enrollment_id AS VARCHAR), 'NULL') AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM enrollments GROUP BY enrollment_id HAVING COUNT(*) > 1 OR bool_or(enrollment_id IS NULL)
UNION ALL
SELECT 'course_prerequisites' AS table_name, concat_ws('|', COALESCE(CAST(course_id AS VARCHAR), 'NULL'), COALESCE(CAST(prereq_course_id AS VARCHAR), 'NULL')) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM course_prerequisites GROUP BY course_id, prereq_course_id HAVING COUNT(*) > 1 OR bool_or(course_id IS NULL OR prereq_course_id IS NULL)
