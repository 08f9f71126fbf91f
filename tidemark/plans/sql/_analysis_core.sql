-- uses: bars, macro_daily
SELECT b.date, b.ticker, b.close, b.volume, b.return_pct, b.realized_vol_20d,
       x.fed_funds_rate, x.cpi, x.vix, b.target_price, b.target_vol
FROM (
  SELECT bar_date AS date, ticker, close, volume, return_pct, realized_vol_20d,
         lead(close) OVER w AS target_price, lead(vol10) OVER w AS target_vol
  FROM (
    SELECT *,
      CASE WHEN count(return_pct) OVER w20 >= 10 THEN stddev_samp(return_pct) OVER w20 END AS realized_vol_20d,
      CASE WHEN count(return_pct) OVER w10 >= 5 THEN stddev_samp(return_pct) OVER w10 END AS vol10
    FROM (SELECT *, 100 * (close / lag(close) OVER (PARTITION BY ticker ORDER BY bar_date) - 1) AS return_pct FROM bars) s
    WINDOW w10 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
           w20 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
  ) v
  WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
) b
LEFT JOIN macro_daily x ON x.date = b.date
