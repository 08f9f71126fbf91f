SELECT upper(trim(ticker)) AS ticker, bar_date, count(*) AS row_count, count(*) - 1 AS surplus
FROM price_bars GROUP BY 1, 2 HAVING count(*) > 1
