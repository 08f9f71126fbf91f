-- uses: analysis_core
SELECT count(*) AS total_rows, 16 AS total_columns, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT ticker) AS tickers, count(DISTINCT date) AS trading_days
FROM analysis_core
