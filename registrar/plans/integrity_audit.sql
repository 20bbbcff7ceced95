-- Every breach of the declared rules: one row per table, rule and row reference.
SELECT table_name, rule, row_ref, CAST(COUNT(*) AS BIGINT) AS rows FROM (
SELECT 'students' AS table_name, 'primary_key' AS rule, COALESCE(CAST(student_id AS VARCHAR), 'NULL') AS row_ref FROM students WHERE (student_id IS NULL) OR (student_id) IN (SELECT (student_id) FROM students WHERE student_id IS NOT NULL GROUP BY student_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'students', 'not_null:first_name', COALESCE(CAST(student_id AS VARCHAR), 'NULL') FROM students WHERE first_name IS NULL
UNION ALL
SELECT 'students', 'not_null:last_name', COALESCE(CAST(student_id AS VARCHAR), 'NULL') FROM students WHERE last_name IS NULL
UNION ALL
SELECT 'students', 'not_null:email', COALESCE(CAST(student_id AS VARCHAR), 'NULL') FROM students WHERE email IS NULL
UNION ALL
SELECT 'students', 'unique:email', COALESCE(CAST(student_id AS VARCHAR), 'NULL') FROM students WHERE email IS NOT NULL AND (email) IN (SELECT (email) FROM students WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)
UNION ALL
SELECT 'instructors' AS table_name, 'primary_key' AS rule, COALESCE(CAST(instructor_id AS VARCHAR), 'NULL') AS row_ref FROM instructors WHERE (instructor_id IS NULL) OR (instructor_id) IN (SELECT (instructor_id) FROM instructors WHERE instructor_id IS NOT NULL GROUP BY instructor_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'instructors', 'not_null:full_name', COALESCE(CAST(instructor_id AS VARCHAR), 'NULL') FROM instructors WHERE full_name IS NULL
UNION ALL
SELECT 'instructors', 'not_null:email', COALESCE(CAST(instructor_id AS VARCHAR), 'NULL') FROM instructors WHERE email IS NULL
UNION ALL
SELECT 'instructors', 'unique:email', COALESCE(CAST(instructor_id AS VARCHAR), 'NULL') FROM instructors WHERE email IS NOT NULL AND (email) IN (SELECT (email) FROM instructors WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)
UNION ALL
SELECT 'courses' AS table_name, 'primary_key' AS rule, COALESCE(CAST(course_id AS VARCHAR), 'NULL') AS row_ref FROM courses WHERE (course_id IS NULL) OR (course_id) IN (SELECT (course_id) FROM courses WHERE course_id IS NOT NULL GROUP BY course_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'courses', 'not_null:course_code', COALESCE(CAST(course_id AS VARCHAR), 'NULL') FROM courses WHERE course_code IS NULL
UNION ALL
SELECT 'courses', 'not_null:title', COALESCE(CAST(course_id AS VARCHAR), 'NULL') FROM courses WHERE title IS NULL
UNION ALL
SELECT 'courses', 'not_null:credits', COALESCE(CAST(course_id AS VARCHAR), 'NULL') FROM courses WHERE credits IS NULL
UNION ALL
SELECT 'courses', 'unique:course_code', COALESCE(CAST(course_id AS VARCHAR), 'NULL') FROM courses WHERE course_code IS NOT NULL AND (course_code) IN (SELECT (course_code) FROM courses WHERE course_code IS NOT NULL GROUP BY course_code HAVING COUNT(*) > 1)
UNION ALL
SELECT 'courses', 'check:credits', COALESCE(CAST(course_id AS VARCHAR), 'NULL') FROM courses WHERE credits IS NOT NULL AND (credits < 1 OR credits > 10)
UNION ALL
SELECT 'terms' AS table_name, 'primary_key' AS rule, COALESCE(CAST(term_id AS VARCHAR), 'NULL') AS row_ref FROM terms WHERE (term_id IS NULL) OR (term_id) IN (SELECT (term_id) FROM terms WHERE term_id IS NOT NULL GROUP BY term_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'terms', 'not_null:name', COALESCE(CAST(term_id AS VARCHAR), 'NULL') FROM terms WHERE name IS NULL
UNION ALL
SELECT 'terms', 'not_null:start_date', COALESCE(CAST(term_id AS VARCHAR), 'NULL') FROM terms WHERE start_date IS NULL
UNION ALL
SELECT 'terms', 'not_null:end_date', COALESCE(CAST(term_id AS VARCHAR), 'NULL') FROM terms WHERE end_date IS NULL
UNION ALL
SELECT 'terms', 'unique:name', COALESCE(CAST(term_id AS VARCHAR), 'NULL') FROM terms WHERE name IS NOT NULL AND (name) IN (SELECT (name) FROM terms WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) > 1)
UNION ALL
SELECT 'terms', 'check:start_date', COALESCE(CAST(term_id AS VARCHAR), 'NULL') FROM terms WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND NOT (start_date < end_date)
UNION ALL
SELECT 'course_offerings' AS table_name, 'primary_key' AS rule, COALESCE(CAST(offering_id AS VARCHAR), 'NULL') AS row_ref FROM course_offerings WHERE (offering_id IS NULL) OR (offering_id) IN (SELECT (offering_id) FROM course_offerings WHERE offering_id IS NOT NULL GROUP BY offering_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'course_offerings', 'not_null:capacity', COALESCE(CAST(offering_id AS VARCHAR), 'NULL') FROM course_offerings WHERE capacity IS NULL
UNION ALL
SELECT 'course_offerings', 'check:capacity', COALESCE(CAST(offering_id AS VARCHAR), 'NULL') FROM course_offerings WHERE capacity IS NOT NULL AND (capacity < 1)
UNION ALL
SELECT 'course_offerings', 'foreign_key:course_id', COALESCE(CAST(offering_id AS VARCHAR), 'NULL') FROM course_offerings ch WHERE course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses p WHERE p.course_id = ch.course_id)
UNION ALL
SELECT 'course_offerings', 'foreign_key:term_id', COALESCE(CAST(offering_id AS VARCHAR), 'NULL') FROM course_offerings ch WHERE term_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM terms p WHERE p.term_id = ch.term_id)
UNION ALL
SELECT 'course_offerings', 'foreign_key:instructor_id', COALESCE(CAST(offering_id AS VARCHAR), 'NULL') FROM course_offerings ch WHERE instructor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM instructors p WHERE p.instructor_id = ch.instructor_id)
UNION ALL
SELECT 'schedule_sessions' AS table_name, 'primary_key' AS rule, COALESCE(CAST(session_id AS VARCHAR), 'NULL') AS row_ref FROM schedule_sessions WHERE (session_id IS NULL) OR (session_id) IN (SELECT (session_id) FROM schedule_sessions WHERE session_id IS NOT NULL GROUP BY session_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'schedule_sessions', 'not_null:start_time', COALESCE(CAST(session_id AS VARCHAR), 'NULL') FROM schedule_sessions WHERE start_time IS NULL
UNION ALL
SELECT 'schedule_sessions', 'not_null:end_time', COALESCE(CAST(session_id AS VARCHAR), 'NULL') FROM schedule_sessions WHERE end_time IS NULL
UNION ALL
SELECT 'schedule_sessions', 'check:day_of_week', COALESCE(CAST(session_id AS VARCHAR), 'NULL') FROM schedule_sessions WHERE day_of_week IS NOT NULL AND (day_of_week < 1 OR day_of_week > 7)
UNION ALL
SELECT 'schedule_sessions', 'check:start_time', COALESCE(CAST(session_id AS VARCHAR), 'NULL') FROM schedule_sessions WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND NOT (start_time < end_time)
UNION ALL
SELECT 'schedule_sessions', 'foreign_key:offering_id', COALESCE(CAST(session_id AS VARCHAR), 'NULL') FROM schedule_sessions ch WHERE offering_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM course_offerings p WHERE p.offering_id = ch.offering_id)
UNION ALL
SELECT 'enrollments' AS table_name, 'primary_key' AS rule, COALESCE(CAST(enrollment_id AS VARCHAR), 'NULL') AS row_ref FROM enrollments WHERE (enrollment_id IS NULL) OR (enrollment_id) IN (SELECT (enrollment_id) FROM enrollments WHERE enrollment_id IS NOT NULL GROUP BY enrollment_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'enrollments', 'unique:offering_id,student_id', COALESCE(CAST(enrollment_id AS VARCHAR), 'NULL') FROM enrollments WHERE offering_id IS NOT NULL AND student_id IS NOT NULL AND (offering_id, student_id) IN (SELECT (offering_id, student_id) FROM enrollments WHERE offering_id IS NOT NULL AND student_id IS NOT NULL GROUP BY offering_id, student_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'enrollments', 'check:status', COALESCE(CAST(enrollment_id AS VARCHAR), 'NULL') FROM enrollments WHERE status IS NOT NULL AND status NOT IN ('enrolled', 'completed', 'dropped')
UNION ALL
SELECT 'enrollments', 'foreign_key:offering_id', COALESCE(CAST(enrollment_id AS VARCHAR), 'NULL') FROM enrollments ch WHERE offering_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM course_offerings p WHERE p.offering_id = ch.offering_id)
UNION ALL
SELECT 'enrollments', 'foreign_key:student_id', COALESCE(CAST(enrollment_id AS VARCHAR), 'NULL') FROM enrollments ch WHERE student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students p WHERE p.student_id = ch.student_id)
UNION ALL
SELECT 'course_prerequisites' AS table_name, 'primary_key' AS rule, concat_ws('|', COALESCE(CAST(course_id AS VARCHAR), 'NULL'), COALESCE(CAST(prereq_course_id AS VARCHAR), 'NULL')) AS row_ref FROM course_prerequisites WHERE (course_id IS NULL OR prereq_course_id IS NULL) OR (course_id, prereq_course_id) IN (SELECT (course_id, prereq_course_id) FROM course_prerequisites WHERE course_id IS NOT NULL AND prereq_course_id IS NOT NULL GROUP BY course_id, prereq_course_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'course_prerequisites', 'check:prereq_course_id', concat_ws('|', COALESCE(CAST(course_id AS VARCHAR), 'NULL'), COALESCE(CAST(prereq_course_id AS VARCHAR), 'NULL')) FROM course_prerequisites WHERE course_id IS NOT NULL AND prereq_course_id IS NOT NULL AND NOT (course_id <> prereq_course_id)
UNION ALL
SELECT 'course_prerequisites', 'foreign_key:course_id', concat_ws('|', COALESCE(CAST(course_id AS VARCHAR), 'NULL'), COALESCE(CAST(prereq_course_id AS VARCHAR), 'NULL')) FROM course_prerequisites ch WHERE course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses p WHERE p.course_id = ch.course_id)
UNION ALL
SELECT 'course_prerequisites', 'foreign_key:prereq_course_id', concat_ws('|', COALESCE(CAST(course_id AS VARCHAR), 'NULL'), COALESCE(CAST(prereq_course_id AS VARCHAR), 'NULL')) FROM course_prerequisites ch WHERE prereq_course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses p WHERE p.course_id = ch.prereq_course_id)
) GROUP BY table_name, rule, row_ref
