-- uses: macro_current
SELECT d.date,
  coalesce((SELECT value FROM macro_current c WHERE c.series_id = 'DFF' AND c.obs_date <= d.date ORDER BY obs_date DESC LIMIT 1),
           (SELECT value FROM macro_current c WHERE c.series_id = 'DFF' ORDER BY obs_date LIMIT 1)) AS fed_funds_rate,
  coalesce((SELECT value FROM macro_current c WHERE c.series_id = 'CPIAUCSL' AND c.obs_date <= d.date ORDER BY obs_date DESC LIMIT 1),
           (SELECT value FROM macro_current c WHERE c.series_id = 'CPIAUCSL' ORDER BY obs_date LIMIT 1)) AS cpi,
  coalesce((SELECT value FROM macro_current c WHERE c.series_id = 'UNRATE' AND c.obs_date <= d.date ORDER BY obs_date DESC LIMIT 1),
           (SELECT value FROM macro_current c WHERE c.series_id = 'UNRATE' ORDER BY obs_date LIMIT 1)) AS unemployment_rate,
  coalesce((SELECT value FROM macro_current c WHERE c.series_id = 'GDP' AND c.obs_date <= d.date ORDER BY obs_date DESC LIMIT 1),
           (SELECT value FROM macro_current c WHERE c.series_id = 'GDP' ORDER BY obs_date LIMIT 1)) AS gdp,
  coalesce((SELECT value FROM macro_current c WHERE c.series_id = 'T10Y2Y' AND c.obs_date <= d.date ORDER BY obs_date DESC LIMIT 1),
           (SELECT value FROM macro_current c WHERE c.series_id = 'T10Y2Y' ORDER BY obs_date LIMIT 1)) AS yield_curve_10y_2y,
  coalesce((SELECT value FROM macro_current c WHERE c.series_id = 'VIXCLS' AND c.obs_date <= d.date ORDER BY obs_date DESC LIMIT 1),
           (SELECT value FROM macro_current c WHERE c.series_id = 'VIXCLS' ORDER BY obs_date LIMIT 1)) AS vix
FROM (
  SELECT CAST(generate_series AS DATE) AS date
  FROM generate_series((SELECT min(obs_date) FROM macro_current)::TIMESTAMP,
                       (SELECT max(obs_date) FROM macro_current)::TIMESTAMP, INTERVAL 1 DAY)
) d
