-- Outcome and place of each new registration request of the latest term.
WITH lt AS (
  SELECT term_id FROM terms
  ORDER BY start_date DESC NULLS LAST, term_id DESC NULLS LAST LIMIT 1
),
seats AS (
  SELECT o.offering_id, greatest(o.capacity - (
    SELECT count(DISTINCT e.enrollment_id) FROM enrollments e
    WHERE e.offering_id = o.offering_id AND e.status = 'enrolled'), 0) AS free
  FROM course_offerings o JOIN lt USING (term_id)
),
earliest AS (
  SELECT * FROM registration_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
),
asked AS (
  SELECT r.request_id, r.offering_id, r.student_id, r.submitted_at, s.free
  FROM earliest r JOIN seats s USING (offering_id)
  WHERE r.request_kind = 'insert' AND lower(trim(r.status)) = 'enrolled'
    AND r.student_id IN (SELECT student_id FROM students)
    AND NOT EXISTS (
      SELECT 1 FROM enrollments e WHERE e.offering_id = r.offering_id AND e.student_id = r.student_id)
  QUALIFY row_number() OVER (PARTITION BY r.offering_id, r.student_id ORDER BY r.submitted_at, r.request_id) = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY offering_id ORDER BY submitted_at, request_id) AS n FROM asked
)
SELECT request_id, offering_id, student_id,
  CASE WHEN n <= free THEN 'seated' ELSE 'waitlisted' END AS outcome,
  CASE WHEN n <= free THEN n ELSE n - free END AS place
FROM ranked
