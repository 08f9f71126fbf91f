-- uses: analysis_core
SELECT ticker, latest_price, earliest_price,
       (latest_price - earliest_price) / earliest_price * 100 AS total_return_pct, avg_volume
FROM (
  SELECT ticker, arg_max(close, date) AS latest_price, arg_min(close, date) AS earliest_price,
         avg(volume) AS avg_volume
  FROM analysis_core GROUP BY ticker
) t
