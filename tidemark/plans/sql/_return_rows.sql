-- uses: training
SELECT * FROM (
  SELECT *, CASE WHEN count(return_pct_lag_1) OVER w = 20 THEN avg(return_pct_lag_1) OVER w END AS return_ma_20
  FROM training
  WINDOW w AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
) r
WHERE return_ma_20 IS NOT NULL
