-- uses: analysis_core
SELECT a.ticker, count(*) AS high_vol_days
FROM analysis_core a
JOIN (SELECT ticker, avg(volume) AS avg_vol FROM analysis_core GROUP BY ticker) v ON v.ticker = a.ticker
WHERE a.realized_vol_20d > 2.5 AND a.volume > v.avg_vol
GROUP BY a.ticker
