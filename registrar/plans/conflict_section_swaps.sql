-- Other sections of the same course that would end a clash in a student's week.
WITH lt AS (
  SELECT term_id FROM terms
  ORDER BY start_date DESC NULLS LAST, term_id DESC NULLS LAST LIMIT 1
),
offered AS (SELECT o.* FROM course_offerings o JOIN lt USING (term_id)),
week AS (
  SELECT DISTINCT e.student_id, s.offering_id, s.day_of_week, s.start_time, s.end_time
  FROM enrollments e JOIN offered USING (offering_id) JOIN schedule_sessions s USING (offering_id)
  WHERE e.status = 'enrolled' AND e.student_id IS NOT NULL
),
clashing AS (
  SELECT DISTINCT a.student_id, a.offering_id
  FROM week a JOIN week b ON a.student_id = b.student_id AND a.day_of_week = b.day_of_week
    AND a.offering_id <> b.offering_id AND a.start_time < b.end_time AND b.start_time < a.end_time
),
taken AS (
  SELECT offering_id, count(DISTINCT enrollment_id) AS n FROM enrollments WHERE status = 'enrolled' GROUP BY offering_id
)
SELECT c.student_id, c.offering_id AS from_offering, o.offering_id AS to_offering
FROM clashing c
JOIN offered f ON f.offering_id = c.offering_id
JOIN offered o ON o.course_id = f.course_id AND o.offering_id <> f.offering_id
LEFT JOIN taken k ON k.offering_id = o.offering_id
WHERE o.capacity > coalesce(k.n, 0)
  AND o.offering_id IN (SELECT offering_id FROM schedule_sessions)
  AND NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = c.student_id AND e.offering_id = o.offering_id)
  AND NOT EXISTS (
    SELECT 1 FROM schedule_sessions s JOIN week w ON w.day_of_week = s.day_of_week
      AND w.start_time < s.end_time AND s.start_time < w.end_time
    WHERE s.offering_id = o.offering_id AND w.student_id = c.student_id AND w.offering_id <> c.offering_id)
