-- Emails shared by several rows once case and surrounding blanks are ignored.
SELECT 'students' AS table_name, lower(trim(email)) AS email_key,
  CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT email) AS BIGINT) AS spellings
FROM students WHERE email IS NOT NULL GROUP BY email_key HAVING COUNT(*) > 1
UNION ALL
SELECT 'instructors', lower(trim(email)) AS email_key, COUNT(*), COUNT(DISTINCT email)
FROM instructors WHERE email IS NOT NULL GROUP BY email_key HAVING COUNT(*) > 1
