-- uses: analysis_core
SELECT vix_regime, ticker, round(avg(return_pct), 3) AS avg_return,
       (sum(count(*)) OVER (PARTITION BY vix_regime))
         / (SELECT count(DISTINCT ticker) FROM analysis_core WHERE return_pct IS NOT NULL) AS days_per_stock
FROM (
  SELECT *, CASE WHEN vix > 25 THEN 'High' WHEN vix < 20 THEN 'Low' ELSE 'Medium' END AS vix_regime
  FROM analysis_core WHERE return_pct IS NOT NULL
) t
GROUP BY vix_regime, ticker
