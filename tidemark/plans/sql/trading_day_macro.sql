-- uses: bars, macro_current
SELECT date,
  coalesce(last_value(fed_funds_rate IGNORE NULLS) OVER f, first_value(fed_funds_rate IGNORE NULLS) OVER b) AS fed_funds_rate,
  coalesce(last_value(cpi IGNORE NULLS) OVER f, first_value(cpi IGNORE NULLS) OVER b) AS cpi,
  coalesce(last_value(unemployment_rate IGNORE NULLS) OVER f, first_value(unemployment_rate IGNORE NULLS) OVER b) AS unemployment_rate,
  coalesce(last_value(gdp IGNORE NULLS) OVER f, first_value(gdp IGNORE NULLS) OVER b) AS gdp,
  coalesce(last_value(yield_curve_10y_2y IGNORE NULLS) OVER f, first_value(yield_curve_10y_2y IGNORE NULLS) OVER b) AS yield_curve_10y_2y,
  coalesce(last_value(vix IGNORE NULLS) OVER f, first_value(vix IGNORE NULLS) OVER b) AS vix
FROM (
  SELECT d.date,
    max(CASE WHEN series_id = 'DFF' THEN value END) AS fed_funds_rate,
    max(CASE WHEN series_id = 'CPIAUCSL' THEN value END) AS cpi,
    max(CASE WHEN series_id = 'UNRATE' THEN value END) AS unemployment_rate,
    max(CASE WHEN series_id = 'GDP' THEN value END) AS gdp,
    max(CASE WHEN series_id = 'T10Y2Y' THEN value END) AS yield_curve_10y_2y,
    max(CASE WHEN series_id = 'VIXCLS' THEN value END) AS vix
  FROM (SELECT DISTINCT bar_date AS date FROM bars) d
  LEFT JOIN macro_current c ON c.obs_date = d.date
  GROUP BY d.date
) t
WINDOW f AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       b AS (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
