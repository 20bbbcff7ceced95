-- Overlapping sessions of different offerings of one instructor, term and weekday.
WITH s AS (
  SELECT ss.session_id, ss.offering_id, ss.day_of_week, ss.start_time, ss.end_time, o.instructor_id, o.term_id
  FROM schedule_sessions ss JOIN course_offerings o ON o.offering_id = ss.offering_id
  WHERE o.instructor_id IS NOT NULL AND o.term_id IS NOT NULL
)
SELECT a.instructor_id, a.term_id, a.day_of_week,
  a.offering_id AS offering_1, b.offering_id AS offering_2,
  a.session_id AS session_1, b.session_id AS session_2,
  a.start_time AS start_1, a.end_time AS end_1, b.start_time AS start_2, b.end_time AS end_2
FROM s a JOIN s b
  ON a.instructor_id = b.instructor_id AND a.term_id = b.term_id AND a.day_of_week = b.day_of_week
 AND a.offering_id < b.offering_id AND a.start_time < b.end_time AND b.start_time < a.end_time
