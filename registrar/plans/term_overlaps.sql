-- Pairs of terms sharing a day or a start date.
WITH p AS (
  SELECT a.term_id AS term_1, b.term_id AS term_2,
    CASE WHEN a.end_date >= a.start_date AND b.end_date >= b.start_date
          AND least(a.end_date, b.end_date) >= greatest(a.start_date, b.start_date)
         THEN CAST(datediff('day', greatest(a.start_date, b.start_date), least(a.end_date, b.end_date)) + 1 AS INTEGER)
         ELSE 0 END AS overlap_days,
    a.start_date = b.start_date AS same_start
  FROM terms a JOIN terms b ON a.term_id < b.term_id
)
SELECT * FROM p WHERE overlap_days > 0 OR same_start
