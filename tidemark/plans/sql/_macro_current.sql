SELECT series_id, obs_date, value
FROM (
  SELECT series_id, obs_date, value,
         row_number() OVER (PARTITION BY series_id, obs_date ORDER BY vintage_date DESC) AS rn
  FROM macro_observations
  WHERE series_id IN ('DFF', 'CPIAUCSL', 'UNRATE', 'GDP', 'T10Y2Y', 'VIXCLS')
) t
WHERE rn = 1 AND value IS NOT NULL
