-- uses: bars
SELECT ticker, bar_date, open, high, low, close, volume, return_pct, price_range, price_range_pct,
       realized_vol_10d, realized_vol_20d, ma_20, ma_50, ma_200, volume_ma_20, volume_ratio, momentum_5d,
       lead(return_pct) OVER w AS target_return_next,
       lead(realized_vol_10d) OVER w AS target_vol_next
FROM (
  SELECT *,
    CASE WHEN count(return_pct) OVER w10 >= 5 THEN stddev_samp(return_pct) OVER w10 END AS realized_vol_10d,
    CASE WHEN count(return_pct) OVER w20 >= 10 THEN stddev_samp(return_pct) OVER w20 END AS realized_vol_20d,
    CASE WHEN volume_ma_20 <> 0 THEN volume / volume_ma_20 END AS volume_ratio
  FROM (
    SELECT ticker, bar_date, open, high, low, close, volume,
      close / lag(close) OVER w - 1 AS return_pct,
      high - low AS price_range,
      (high - low) / close AS price_range_pct,
      close / lag(close, 5) OVER w - 1 AS momentum_5d,
      CASE WHEN count(close) OVER w20 >= 10 THEN avg(close) OVER w20 END AS ma_20,
      CASE WHEN count(close) OVER w50 >= 25 THEN avg(close) OVER w50 END AS ma_50,
      CASE WHEN count(close) OVER w200 >= 100 THEN avg(close) OVER w200 END AS ma_200,
      CASE WHEN count(volume) OVER w20 >= 10 THEN avg(volume) OVER w20 END AS volume_ma_20
    FROM bars
    WINDOW w AS (PARTITION BY ticker ORDER BY bar_date),
           w20 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
           w50 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
           w200 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
  ) a
  WINDOW w10 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
) b
WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
