-- uses: return_rows
SELECT 'ma20' AS model, ticker, bar_date, target_return_next AS y_true, return_ma_20 AS y_pred
FROM return_rows
WHERE NOT coalesce(bar_date <= (
  SELECT max(bar_date) FROM (
    SELECT bar_date, sum(c) OVER (ORDER BY bar_date) AS upto
    FROM (SELECT bar_date, count(*) AS c FROM return_rows GROUP BY bar_date) p
  ) q
  WHERE upto <= (SELECT floor(0.8 * count(*)) FROM return_rows)
), false)
