-- uses: bars
SELECT ticker, count(*) AS bars, min(bar_date) AS first_date, max(bar_date) AS last_date,
       count(open) AS open_count, count(high) AS high_count, count(low) AS low_count,
       count(close) AS close_count, count(volume) AS volume_count
FROM bars GROUP BY ticker
