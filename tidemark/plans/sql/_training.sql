-- uses: model
SELECT * FROM (
  SELECT *,
    lag(return_pct, 1) OVER w AS return_pct_lag_1,
    lag(return_pct, 2) OVER w AS return_pct_lag_2,
    lag(return_pct, 3) OVER w AS return_pct_lag_3,
    ma_20 / ma_50 AS momentum_ratio_s_m,
    ma_50 / ma_200 AS momentum_ratio_m_l,
    realized_vol_10d / (realized_vol_20d + 0.000001) AS volatility_ratio,
    greatest(-5.0, least(5.0, (close - ma_20) / (realized_vol_10d + 0.000001))) AS price_zscore
  FROM model
  WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
) t
WHERE return_pct_lag_3 IS NOT NULL
