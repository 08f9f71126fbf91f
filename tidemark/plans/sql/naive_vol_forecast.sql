-- uses: training
SELECT 'naive' AS model, ticker, bar_date, target_vol_next AS y_true, realized_vol_10d AS y_pred
FROM training
WHERE NOT coalesce(bar_date <= (
  SELECT max(bar_date) FROM (
    SELECT bar_date, sum(c) OVER (ORDER BY bar_date) AS upto
    FROM (SELECT bar_date, count(*) AS c FROM training GROUP BY bar_date) p
  ) q
  WHERE upto <= (SELECT floor(0.8 * count(*)) FROM training)
), false)
