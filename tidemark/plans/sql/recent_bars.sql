-- uses: bars
SELECT ticker, CAST(recency AS INTEGER) AS recency, bar_date, open, high, low, close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) AS recency FROM bars) t
WHERE recency <= 30
