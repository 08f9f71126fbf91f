-- uses: training
SELECT t.ticker, t.bar_date,
       CASE WHEN t.bar_date <= (
         SELECT max(bar_date) FROM (
           SELECT bar_date, sum(c) OVER (ORDER BY bar_date) AS upto
           FROM (SELECT bar_date, count(*) AS c FROM training GROUP BY bar_date) p
         ) q
         WHERE upto <= (SELECT floor(0.8 * count(*)) FROM training)
       ) THEN 'train' ELSE 'test' END AS pooled_split,
       CASE WHEN row_number() OVER (PARTITION BY t.ticker ORDER BY t.bar_date)
                 <= floor(0.8 * count(*) OVER (PARTITION BY t.ticker)) THEN 'train' ELSE 'test' END AS ticker_split
FROM training t
