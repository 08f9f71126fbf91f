-- uses: bars
SELECT ticker, previous_date, bar_date, CAST(bar_date - previous_date AS INTEGER) AS gap_days
FROM (SELECT ticker, bar_date, lag(bar_date) OVER (PARTITION BY ticker ORDER BY bar_date) AS previous_date FROM bars) t
WHERE bar_date - previous_date > 5
