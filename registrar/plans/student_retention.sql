-- Students by first active term, and how many of them are active in each term from then on.
WITH ranked AS (SELECT term_id, row_number() OVER (ORDER BY start_date, term_id) AS n FROM terms),
active AS (
  SELECT DISTINCT e.student_id, r.term_id, r.n
  FROM enrollments e JOIN course_offerings o USING (offering_id) JOIN ranked r USING (term_id)
  WHERE e.status IN ('enrolled', 'completed') AND e.student_id IS NOT NULL
),
entries AS (SELECT student_id, min(n) AS entry FROM active GROUP BY student_id),
cohorts AS (SELECT entry, count(*) AS cohort_size FROM entries GROUP BY entry)
SELECT f.term_id AS entry_term_id, r.term_id, c.cohort_size,
  (SELECT count(*) FROM active a JOIN entries e USING (student_id) WHERE e.entry = c.entry AND a.n = r.n) AS active_students
FROM cohorts c JOIN ranked f ON f.n = c.entry JOIN ranked r ON r.n >= c.entry
