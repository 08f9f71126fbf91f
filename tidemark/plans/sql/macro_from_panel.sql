-- uses: model
SELECT bar_date,
       arg_min(fed_funds_rate, ticker) AS fed_funds_rate, arg_min(cpi, ticker) AS cpi,
       arg_min(unemployment_rate, ticker) AS unemployment_rate, arg_min(gdp, ticker) AS gdp,
       arg_min(yield_curve_10y_2y, ticker) AS yield_curve_10y_2y, arg_min(vix, ticker) AS vix
FROM model GROUP BY bar_date
