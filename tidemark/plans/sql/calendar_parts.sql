-- uses: model
SELECT ticker, bar_date, CAST(year(bar_date) AS INTEGER) AS year, CAST(month(bar_date) AS INTEGER) AS month,
       CAST(quarter(bar_date) AS INTEGER) AS quarter, CAST(isodow(bar_date) - 1 AS INTEGER) AS day_of_week
FROM model
