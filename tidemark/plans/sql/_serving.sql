-- uses: bars
SELECT ticker, bar_date, open, high, low, close, volume, return_pct, log_return,
       realized_vol_10d, realized_vol_20d, rolling_std_20, ma_20, ma_50, ma_200,
       ma_20 AS ma20, ma_50 AS ma50, ma_200 AS ma200, volume_ma_20, price_range, price_range_pct,
       volume_ratio, momentum_5d, momentum_20d, momentum_60d, momentum_ratio_s_m, momentum_ratio_m_l,
       CASE WHEN realized_vol_20d = 0 AND realized_vol_10d <> 0 THEN 0.0
            WHEN realized_vol_20d = 0 THEN NULL ELSE realized_vol_10d / realized_vol_20d END AS volatility_ratio,
       return_pct_lag_1, return_pct_lag_2, return_pct_lag_3, price_zscore, rsi
FROM (
  SELECT *,
    CASE WHEN count(log_return) OVER w10 = 10 THEN stddev_samp(log_return) OVER w10 END * sqrt(252) AS realized_vol_10d,
    CASE WHEN count(log_return) OVER w20 = 20 THEN stddev_samp(log_return) OVER w20 END * sqrt(252) AS realized_vol_20d,
    CASE WHEN count(log_return) OVER w20 = 20 THEN stddev_samp(log_return) OVER w20 END AS rolling_std_20,
    lag(return_pct, 1) OVER w AS return_pct_lag_1,
    lag(return_pct, 2) OVER w AS return_pct_lag_2,
    lag(return_pct, 3) OVER w AS return_pct_lag_3,
    coalesce(100 - 100 / (1 + (CASE WHEN count(gain) OVER w14 = 14 THEN avg(gain) OVER w14 END)
                             / nullif(CASE WHEN count(loss) OVER w14 = 14 THEN avg(loss) OVER w14 END, 0)), 50.0) AS rsi
  FROM (
    SELECT *,
      CASE WHEN prev_close = 0 AND price_range <> 0 THEN 0.0 WHEN prev_close = 0 THEN NULL ELSE price_range / prev_close END AS price_range_pct,
      CASE WHEN prev_volume = 0 AND volume <> 0 THEN 0.0 WHEN prev_volume = 0 THEN NULL ELSE volume / prev_volume END AS volume_ratio,
      CASE WHEN momentum_20d = 0 AND momentum_5d <> 0 THEN 0.0 WHEN momentum_20d = 0 THEN NULL ELSE momentum_5d / momentum_20d END AS momentum_ratio_s_m,
      CASE WHEN momentum_60d = 0 AND momentum_20d <> 0 THEN 0.0 WHEN momentum_60d = 0 THEN NULL ELSE momentum_20d / momentum_60d END AS momentum_ratio_m_l,
      CASE WHEN close_std_20 = 0 AND close - ma_20 <> 0 THEN 0.0 WHEN close_std_20 = 0 THEN NULL ELSE (close - ma_20) / close_std_20 END AS price_zscore,
      CASE WHEN delta IS NULL THEN NULL WHEN delta > 0 THEN delta ELSE 0.0 END AS gain,
      CASE WHEN delta IS NULL THEN NULL WHEN delta < 0 THEN -delta ELSE 0.0 END AS loss
    FROM (
      SELECT ticker, bar_date, open, high, low, close, volume,
        close / lag(close) OVER w - 1 AS return_pct,
        ln(close / lag(close) OVER w) AS log_return,
        CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma_20,
        CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma_50,
        CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS ma_200,
        CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS volume_ma_20,
        CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS close_std_20,
        high - low AS price_range,
        lag(close) OVER w AS prev_close,
        lag(volume) OVER w AS prev_volume,
        close / lag(close, 5) OVER w - 1 AS momentum_5d,
        close / lag(close, 20) OVER w - 1 AS momentum_20d,
        close / lag(close, 60) OVER w - 1 AS momentum_60d,
        close - lag(close) OVER w AS delta
      FROM bars
      WINDOW w AS (PARTITION BY ticker ORDER BY bar_date),
             w20 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
             w50 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
             w200 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
    ) a
  ) b
  WINDOW w AS (PARTITION BY ticker ORDER BY bar_date),
         w10 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
) c
WHERE COLUMNS(*) IS NOT NULL
