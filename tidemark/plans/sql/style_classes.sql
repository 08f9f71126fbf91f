-- uses: bars
SELECT ticker, pe_ratio, debt_to_equity,
       CASE WHEN pe_ratio < 30 AND debt_to_equity < 1 THEN 'Value'
            WHEN pe_ratio >= 30 THEN 'Growth' ELSE 'Balanced' END AS stock_category
FROM (
  SELECT b.ticker, m.pe_ratio, m.debt_to_equity,
         row_number() OVER (PARTITION BY b.ticker ORDER BY b.bar_date DESC) AS rn
  FROM bars b
  ASOF LEFT JOIN (SELECT DISTINCT * FROM valuation_marks) m
    ON b.ticker = m.ticker AND b.bar_date >= m.mark_date
) t
WHERE rn = 1
