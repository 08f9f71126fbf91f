-- uses: bars
SELECT ticker, min(bar_date) AS first_day, max(bar_date) AS last_day,
       count(*) FILTER (WHERE fetched_at IS NULL) AS missing_days, count(fetched_at) AS partial_days
FROM (
  SELECT *, count(*) FILTER (WHERE final) OVER (PARTITION BY ticker ORDER BY bar_date) AS run
  FROM (
    SELECT l.ticker, d.bar_date, b.fetched_at, coalesce(b.fetched_at >= d.bar_date + INTERVAL 21 HOUR, false) AS final
    FROM (SELECT DISTINCT upper(trim(ticker)) AS ticker FROM ticker_universe) l
    CROSS JOIN (SELECT DISTINCT bar_date FROM bars) d
    LEFT JOIN bars b ON b.ticker = l.ticker AND b.bar_date = d.bar_date
    WHERE d.bar_date >= coalesce((SELECT min(f.bar_date) FROM bars f WHERE f.ticker = l.ticker), DATE '0001-01-01')
  ) due
) numbered
WHERE NOT final
GROUP BY ticker, run
