-- uses: serving
SELECT request_id, bar_date, ticker, open, high, low, close, volume, return_pct, price_range, price_range_pct,
       realized_vol_10d, realized_vol_20d, ma_20, ma_50, ma_200, volume_ma_20, volume_ratio, momentum_5d,
       coalesce(p_ffr, 3.90) AS fed_funds_rate, coalesce(p_cpi, 3.0) AS cpi, coalesce(p_unemp, 4.35) AS unemployment_rate,
       coalesce(p_gdp, 4.0) AS gdp, coalesce(p_yc, 0.52) AS yield_curve_10y_2y, coalesce(p_vix, 16.37) AS vix,
       return_pct_lag_1, return_pct_lag_2, return_pct_lag_3, momentum_ratio_s_m, momentum_ratio_m_l,
       volatility_ratio, price_zscore
FROM (
  SELECT r.*, s.*,
         row_number() OVER (PARTITION BY r.request_id ORDER BY s.bar_date DESC) AS rn
  FROM (
    SELECT request_id, upper(trim(ticker_text)) AS rticker,
           CAST(timezone('UTC', requested_at) AS DATE) AS asof,
           CASE WHEN regexp_full_match(trim(fed_funds_rate), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(fed_funds_rate) AS DOUBLE)) THEN TRY_CAST(trim(fed_funds_rate) AS DOUBLE) END AS p_ffr,
           CASE WHEN regexp_full_match(trim(cpi), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(cpi) AS DOUBLE)) THEN TRY_CAST(trim(cpi) AS DOUBLE) END AS p_cpi,
           CASE WHEN regexp_full_match(trim(unemployment_rate), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(unemployment_rate) AS DOUBLE)) THEN TRY_CAST(trim(unemployment_rate) AS DOUBLE) END AS p_unemp,
           CASE WHEN regexp_full_match(trim(gdp), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(gdp) AS DOUBLE)) THEN TRY_CAST(trim(gdp) AS DOUBLE) END AS p_gdp,
           CASE WHEN regexp_full_match(trim(yield_curve), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(yield_curve) AS DOUBLE)) THEN TRY_CAST(trim(yield_curve) AS DOUBLE) END AS p_yc,
           CASE WHEN regexp_full_match(trim(vix), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(vix) AS DOUBLE)) THEN TRY_CAST(trim(vix) AS DOUBLE) END AS p_vix
    FROM prediction_requests
  ) r
  JOIN serving s ON s.ticker = r.rticker AND s.bar_date <= r.asof
) t
WHERE rn = 1
