-- Offerings for accepted plans, numbered after the greatest offering_id in plan order.
WITH single AS (
  SELECT course_code, MIN(course_id) AS course_id FROM courses GROUP BY course_code HAVING COUNT(*) = 1
),
emails AS (
  SELECT lower(trim(email)) AS k, MIN(instructor_id) AS instructor_id
  FROM instructors WHERE email IS NOT NULL GROUP BY k HAVING COUNT(*) = 1
),
names AS (SELECT name, MIN(term_id) AS term_id FROM terms GROUP BY name),
acc AS (
  SELECT p.plan_id, s.course_id, n.term_id, e.instructor_id, p.capacity
  FROM offering_plans p
  JOIN single s ON s.course_code = p.course_code
  LEFT JOIN names n ON n.name = p.term_name
  LEFT JOIN emails e ON e.k = lower(trim(p.instructor_email))
  WHERE p.term_name IS NOT NULL AND p.capacity > 0
)
SELECT plan_id,
  CAST((SELECT COALESCE(MAX(offering_id), 0) FROM course_offerings) + row_number() OVER (ORDER BY plan_id) AS BIGINT) AS offering_id,
  course_id, term_id, instructor_id, capacity
FROM acc
