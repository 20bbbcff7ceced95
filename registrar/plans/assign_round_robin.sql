-- Instructors dealt in rotation to accepted plans without a usable instructor.
WITH single AS (
  SELECT course_code, MIN(course_id) AS course_id FROM courses GROUP BY course_code HAVING COUNT(*) = 1
),
emails AS (
  SELECT lower(trim(email)) AS k FROM instructors WHERE email IS NOT NULL GROUP BY k HAVING COUNT(*) = 1
),
p AS (
  SELECT p.plan_id, row_number() OVER (ORDER BY p.course_code, p.section, p.plan_id) AS r
  FROM offering_plans p
  JOIN single s ON s.course_code = p.course_code
  WHERE p.term_name IS NOT NULL AND p.capacity > 0
    AND NOT EXISTS (SELECT 1 FROM emails e WHERE e.k = lower(trim(p.instructor_email)))
),
i AS (
  SELECT instructor_id, row_number() OVER (ORDER BY instructor_id) AS r
  FROM (SELECT DISTINCT instructor_id FROM instructors WHERE instructor_id IS NOT NULL)
)
SELECT p.plan_id, i.instructor_id
FROM p JOIN i ON i.r = ((p.r - 1) % (SELECT COUNT(*) FROM i)) + 1
