-- Rows with status exactly 'enrolled' per offering, zeros included.
SELECT o.offering_id, CAST(COUNT(e.offering_id) AS BIGINT) AS enrolled_now
FROM course_offerings o
LEFT JOIN enrollments e ON e.offering_id = o.offering_id AND e.status = 'enrolled'
GROUP BY o.offering_id
