-- Requests to hold back, with the first failing reason.
WITH f AS (
  SELECT * FROM registration_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
),
j AS (
  SELECT f.*,
    CASE
      WHEN f.student_id IS NULL OR NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = f.student_id) THEN 'unknown_student'
      WHEN NOT EXISTS (SELECT 1 FROM course_offerings o WHERE o.offering_id = f.offering_id) THEN 'unknown_offering'
      WHEN coalesce(lower(trim(f.status)) NOT IN ('enrolled', 'completed', 'dropped'), true) THEN 'bad_status'
      WHEN f.grade_text IS NOT NULL AND NOT coalesce(
        regexp_matches(trim(f.grade_text), '^[+-]?[0-9]+(\.[0-9]+)?$')
        AND abs(round(TRY_CAST(regexp_extract(trim(f.grade_text), '^([+-]?[0-9]+(\.[0-9]{1,3})?)', 1) AS DECIMAL(38,3)), 2)) <= 999.99,
        false) THEN 'bad_grade'
    END AS reason
  FROM f
),
rb AS (
  SELECT DISTINCT batch_id FROM j
  WHERE reason IS NULL AND request_kind = 'upsert'
  GROUP BY batch_id, offering_id, student_id HAVING COUNT(*) > 1
)
SELECT request_id, batch_id,
  COALESCE(reason, CASE WHEN request_kind = 'upsert' AND batch_id IN (SELECT batch_id FROM rb) THEN 'rejected_batch' END) AS reason
FROM j
WHERE COALESCE(reason, CASE WHEN request_kind = 'upsert' AND batch_id IN (SELECT batch_id FROM rb) THEN 'rejected_batch' END) IS NOT NULL
