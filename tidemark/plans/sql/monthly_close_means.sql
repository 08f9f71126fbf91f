-- uses: model
SELECT ticker, 'month' AS period, last_day(bar_date) AS period_end, avg(close) AS mean_close, count(*) AS n
FROM model GROUP BY ticker, last_day(bar_date)
UNION ALL
SELECT ticker, 'quarter' AS period, last_day(date_trunc('quarter', bar_date) + INTERVAL 2 MONTH) AS period_end,
       avg(close) AS mean_close, count(*) AS n
FROM model GROUP BY ticker, last_day(date_trunc('quarter', bar_date) + INTERVAL 2 MONTH)
