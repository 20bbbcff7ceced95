-- Values of unique columns held by more than one row; keys with a NULL are exempt.
SELECT 'students' AS table_name, 'email' AS unique_columns, CAST(email AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM students WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
UNION ALL
SELECT 'instructors' AS table_name, 'email' AS unique_columns, CAST(email AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM instructors WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
UNION ALL
SELECT 'courses' AS table_name, 'course_code' AS unique_columns, CAST(course_code AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM courses WHERE course_code IS NOT NULL GROUP BY course_code HAVING COUNT(*) > 1
UNION ALL
SELECT 'terms' AS table_name, 'name' AS unique_columns, CAST(name AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM terms WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) > 1
UNION ALL
SELECT 'enrollments' AS table_name, 'offering_id,student_id' AS unique_columns, concat_ws('|', CAST(offering_id AS VARCHAR), CAST(student_id AS VARCHAR)) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM enrollments WHERE offering_id IS NOT NULL AND student_id IS NOT NULL GROUP BY offering_id, student_id HAVING COUNT(*) > 1
