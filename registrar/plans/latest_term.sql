-- The term with the greatest start date; the higher id on a tie.
SELECT term_id, name, start_date, end_date
FROM terms
ORDER BY start_date DESC NULLS LAST, term_id DESC NULLS LAST
LIMIT 1
