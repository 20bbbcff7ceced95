-- NULL counts per table and not-null column, for columns with any.
SELECT * FROM (
SELECT 'students' AS table_name, 'student_id' AS column_name, CAST(COUNT(*) FILTER (WHERE student_id IS NULL) AS BIGINT) AS null_rows FROM students
UNION ALL
SELECT 'students' AS table_name, 'first_name' AS column_name, CAST(COUNT(*) FILTER (WHERE first_name IS NULL) AS BIGINT) AS null_rows FROM students
UNION ALL
SELECT 'students' AS table_name, 'last_name' AS column_name, CAST(COUNT(*) FILTER (WHERE last_name IS NULL) AS BIGINT) AS null_rows FROM students
UNION ALL
SELECT 'students' AS table_name, 'email' AS column_name, CAST(COUNT(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_rows FROM students
UNION ALL
SELECT 'instructors' AS table_name, 'instructor_id' AS column_name, CAST(COUNT(*) FILTER (WHERE instructor_id IS NULL) AS BIGINT) AS null_rows FROM instructors
UNION ALL
SELECT 'instructors' AS table_name, 'full_name' AS column_name, CAST(COUNT(*) FILTER (WHERE full_name IS NULL) AS BIGINT) AS null_rows FROM instructors
UNION ALL
SELECT 'instructors' AS table_name, 'email' AS column_name, CAST(COUNT(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_rows FROM instructors
UNION ALL
SELECT 'courses' AS table_name, 'course_id' AS column_name, CAST(COUNT(*) FILTER (WHERE course_id IS NULL) AS BIGINT) AS null_rows FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'course_code' AS column_name, CAST(COUNT(*) FILTER (WHERE course_code IS NULL) AS BIGINT) AS null_rows FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'title' AS column_name, CAST(COUNT(*) FILTER (WHERE title IS NULL) AS BIGINT) AS null_rows FROM courses
UNION ALL
SELECT 'courses' AS table_name, 'credits' AS column_name, CAST(COUNT(*) FILTER (WHERE credits IS NULL) AS BIGINT) AS null_rows FROM courses
UNION ALL
SELECT 'terms' AS table_name, 'term_id' AS column_name, CAST(COUNT(*) FILTER (WHERE term_id IS NULL) AS BIGINT) AS null_rows FROM terms
UNION ALL
SELECT 'terms' AS table_name, 'name' AS column_name, CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_rows FROM terms
UNION ALL
SELECT 'terms' AS table_name, 'start_date' AS column_name, CAST(COUNT(*) FILTER (WHERE start_date IS NULL) AS BIGINT) AS null_rows FROM terms
UNION ALL
SELECT 'terms' AS table_name, 'end_date' AS column_name, CAST(COUNT(*) FILTER (WHERE end_date IS NULL) AS BIGINT) AS null_rows FROM terms
UNION ALL
SELECT 'course_offerings' AS table_name, 'offering_id' AS column_name, CAST(COUNT(*) FILTER (WHERE offering_id IS NULL) AS BIGINT) AS null_rows FROM course_offerings
UNION ALL
SELECT 'course_offerings' AS table_name, 'capacity' AS column_name, CAST(COUNT(*) FILTER (WHERE capacity IS NULL) AS BIGINT) AS null_rows FROM course_offerings
UNION ALL
SELECT 'schedule_sessions' AS table_name, 'session_id' AS column_name, CAST(COUNT(*) FILTER (WHERE session_id IS NULL) AS BIGINT) AS null_rows FROM schedule_sessions
UNION ALL
SELECT 'schedule_sessions' AS table_name, 'start_time' AS column_name, CAST(COUNT(*) FILTER (WHERE start_time IS NULL) AS BIGINT) AS null_rows FROM schedule_sessions
UNION ALL
SELECT 'schedule_sessions' AS table_name, 'end_time' AS column_name, CAST(COUNT(*) FILTER (WHERE end_time IS NULL) AS BIGINT) AS null_rows FROM schedule_sessions
UNION ALL
SELECT 'enrollments' AS table_name, 'enrollment_id' AS column_name, CAST(COUNT(*) FILTER (WHERE enrollment_id IS NULL) AS BIGINT) AS null_rows FROM enrollments
UNION ALL
SELECT 'course_prerequisites' AS table_name, 'course_id' AS column_name, CAST(COUNT(*) FILTER (WHERE course_id IS NULL) AS BIGINT) AS null_rows FROM course_prerequisites
UNION ALL
SELECT 'course_prerequisites' AS table_name, 'prereq_course_id' AS column_name, CAST(COUNT(*) FILTER (WHERE prereq_course_id IS NULL) AS BIGINT) AS null_rows FROM course_prerequisites
) WHERE null_rows > 0
