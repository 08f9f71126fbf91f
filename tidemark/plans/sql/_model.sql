-- uses: metrics, macro_daily
SELECT m.*, x.fed_funds_rate, x.cpi, x.unemployment_rate, x.gdp, x.yield_curve_10y_2y, x.vix
FROM metrics m ASOF LEFT JOIN macro_daily x ON m.bar_date >= x.date
WHERE m.open IS NOT NULL AND m.high IS NOT NULL AND m.low IS NOT NULL AND m.volume IS NOT NULL
  AND m.return_pct IS NOT NULL AND m.price_range IS NOT NULL AND m.price_range_pct IS NOT NULL
  AND m.realized_vol_10d IS NOT NULL AND m.realized_vol_20d IS NOT NULL AND m.ma_20 IS NOT NULL
  AND m.ma_50 IS NOT NULL AND m.ma_200 IS NOT NULL AND m.volume_ma_20 IS NOT NULL
  AND m.volume_ratio IS NOT NULL AND m.momentum_5d IS NOT NULL AND m.target_return_next IS NOT NULL
  AND m.target_vol_next IS NOT NULL AND x.fed_funds_rate IS NOT NULL AND x.cpi IS NOT NULL
  AND x.unemployment_rate IS NOT NULL AND x.gdp IS NOT NULL AND x.yield_curve_10y_2y IS NOT NULL
  AND x.vix IS NOT NULL
