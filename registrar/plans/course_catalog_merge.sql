-- Courses that share a code with one of a lower id, and how many rows named them.
WITH coded AS (SELECT course_id, min(course_id) OVER (PARTITION BY lower(trim(course_code))) AS merged_into FROM courses)
SELECT c.course_id, c.merged_into,
  (SELECT count(*) FROM course_offerings o WHERE o.course_id = c.course_id) AS offerings_moved,
  (SELECT count(*) FROM course_prerequisites p WHERE c.course_id IN (p.course_id, p.prereq_course_id)) AS prerequisites_moved
FROM coded c WHERE c.course_id <> c.merged_into
