-- Typed grades of incoming requests that do not fit DECIMAL(5,2).
SELECT grade_text, CAST(COUNT(*) AS BIGINT) AS rows
FROM registration_requests
WHERE grade_text IS NOT NULL
  AND NOT coalesce(
    regexp_matches(trim(grade_text), '^[+-]?[0-9]+(\.[0-9]+)?$')
    AND abs(round(TRY_CAST(regexp_extract(trim(grade_text), '^([+-]?[0-9]+(\.[0-9]{1,3})?)', 1) AS DECIMAL(38,3)), 2)) <= 999.99,
    false)
GROUP BY grade_text
