-- Latest-term offerings lacking an instructor, sessions or a known course.
WITH lt AS (
  SELECT term_id FROM terms
  ORDER BY start_date DESC NULLS LAST, term_id DESC NULLS LAST LIMIT 1
),
f AS (
  SELECT o.offering_id,
    NOT EXISTS (SELECT 1 FROM instructors i WHERE i.instructor_id = o.instructor_id) AS no_instructor,
    NOT EXISTS (SELECT 1 FROM schedule_sessions s WHERE s.offering_id = o.offering_id) AS no_sessions,
    NOT EXISTS (SELECT 1 FROM courses c WHERE c.course_id = o.course_id) AS no_course
  FROM course_offerings o JOIN lt ON lt.term_id = o.term_id
)
SELECT * FROM f WHERE no_instructor OR no_sessions OR no_course
