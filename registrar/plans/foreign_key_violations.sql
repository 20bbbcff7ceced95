-- References to absent parents, grouped by child row reference.
SELECT 'course_offerings' AS table_name, 'course_id' AS column_name, COALESCE(CAST(offering_id AS VARCHAR), 'NULL') AS row_ref, CAST(course_id AS BIGINT) AS missing_id, CAST(COUNT(*) AS BIGINT) AS rows FROM course_offerings ch WHERE course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses p WHERE p.course_id = ch.course_id) GROUP BY row_ref, course_id
UNION ALL
SELECT 'course_offerings' AS table_name, 'term_id' AS column_name, COALESCE(CAST(offering_id AS VARCHAR), 'NULL') AS row_ref, CAST(term_id AS BIGINT) AS missing_id, CAST(COUNT(*) AS BIGINT) AS rows FROM course_offerings ch WHERE term_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM terms p WHERE p.term_id = ch.term_id) GROUP BY row_ref, term_id
UNION ALL
SELECT 'course_offerings' AS table_name, 'instructor_id' AS column_name, COALESCE(CAST(offering_id AS VARCHAR), 'NULL') AS row_ref, CAST(instructor_id AS BIGINT) AS missing_id, CAST(COUNT(*) AS BIGINT) AS rows FROM course_offerings ch WHERE instructor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM instructors p WHERE p.instructor_id = ch.instructor_id) GROUP BY row_ref, instructor_id
UNION ALL
SELECT 'schedule_sessions' AS table_name, 'offering_id' AS column_name, COALESCE(CAST(session_id AS VARCHAR), 'NULL') AS row_ref, CAST(offering_id AS BIGINT) AS missing_id, CAST(COUNT(*) AS BIGINT) AS rows FROM schedule_sessions ch WHERE offering_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM course_offerings p WHERE p.offering_id = ch.offering_id) GROUP BY row_ref, offering_id
UNION ALL
SELECT 'enrollments' AS table_name, 'offering_id' AS column_name, COALESCE(CAST(enrollment_id AS VARCHAR), 'NULL') AS row_ref, CAST(offering_id AS BIGINT) AS missing_id, CAST(COUNT(*) AS BIGINT) AS rows FROM enrollments ch WHERE offering_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM course_offerings p WHERE p.offering_id = ch.offering_id) GROUP BY row_ref, offering_id
UNION ALL
SELECT 'enrollments' AS table_name, 'student_id' AS column_name, COALESCE(CAST(enrollment_id AS VARCHAR), 'NULL') AS row_ref, CAST(student_id AS BIGINT) AS missing_id, CAST(COUNT(*) AS BIGINT) AS rows FROM enrollments ch WHERE student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students p WHERE p.student_id = ch.student_id) GROUP BY row_ref, student_id
UNION ALL
SELECT 'course_prerequisites' AS table_name, 'course_id' AS column_name, concat_ws('|', COALESCE(CAST(course_id AS VARCHAR), 'NULL'), COALESCE(CAST(prereq_course_id AS VARCHAR), 'NULL')) AS row_ref, CAST(course_id AS BIGINT) AS missing_id, CAST(COUNT(*) AS BIGINT) AS rows FROM course_prerequisites ch WHERE course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses p WHERE p.course_id = ch.course_id) GROUP BY row_ref, course_id
UNION ALL
SELECT 'course_prerequisites' AS table_name, 'prereq_course_id' AS column_name, concat_ws('|', COALESCE(CAST(course_id AS VARCHAR), 'NULL'), COALESCE(CAST(prereq_course_id AS VARCHAR), 'NULL')) AS row_ref, CAST(prereq_course_id AS BIGINT) AS missing_id, CAST(COUNT(*) AS BIGINT) AS rows FROM course_prerequisites ch WHERE prereq_course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses p WHERE p.course_id = ch.prereq_course_id) GROUP BY row_ref, prereq_course_id
