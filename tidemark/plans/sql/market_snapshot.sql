-- uses: bars
SELECT ticker, bar_date, close AS price, close - prev_close AS change,
       (close - prev_close) / prev_close * 100 AS change_pct, volume
FROM (
  SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY bar_date) AS prev_close,
         row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) AS rn
  FROM bars
) t
WHERE rn = 1 AND prev_close IS NOT NULL
