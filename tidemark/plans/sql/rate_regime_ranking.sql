-- uses: analysis_core
SELECT rate_regime, ticker, avg_return, volatility, sharpe_ratio, volume_ratio, days_traded,
       CAST(rank() OVER (PARTITION BY rate_regime ORDER BY sharpe_ratio DESC NULLS LAST) AS INTEGER) AS performance_rank
FROM (
  SELECT r.rate_regime, r.ticker, r.avg_return, r.volatility,
         CASE WHEN r.volatility <> 0 THEN round(r.avg_return / r.volatility, 4) END AS sharpe_ratio,
         round(r.regime_volume / o.overall_volume, 2) AS volume_ratio,
         r.days_traded
  FROM (
    SELECT CASE WHEN fed_funds_rate < 3 THEN 'Low_Rate' WHEN fed_funds_rate <= 4 THEN 'Medium_Rate'
                ELSE 'High_Rate' END AS rate_regime,
           ticker,
           round(avg(return_pct), 3) AS avg_return,
           round(stddev_pop(return_pct), 3) AS volatility,
           round(avg(volume), 0) AS regime_volume,
           count(*) AS days_traded
    FROM analysis_core WHERE return_pct IS NOT NULL
    GROUP BY 1, 2
  ) r
  JOIN (SELECT ticker, round(avg(volume), 0) AS overall_volume FROM analysis_core GROUP BY ticker) o
    ON o.ticker = r.ticker
) t
