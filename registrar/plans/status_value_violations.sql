-- Enrolment status values outside the allowed list.
SELECT status, CAST(COUNT(*) AS BIGINT) AS rows FROM enrollments WHERE status IS NOT NULL AND status NOT IN ('enrolled', 'completed', 'dropped') GROUP BY status
