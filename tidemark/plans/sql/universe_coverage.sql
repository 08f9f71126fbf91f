-- uses: bars
SELECT coalesce(l.ticker, t.ticker) AS ticker,
       CASE WHEN t.ticker IS NULL THEN 'listed_without_bars' ELSE 'bars_not_listed' END AS side
FROM (SELECT DISTINCT ticker FROM ticker_universe) l
FULL OUTER JOIN (SELECT DISTINCT ticker FROM bars) t ON l.ticker = t.ticker
WHERE l.ticker IS NULL OR t.ticker IS NULL
