SELECT ticker, bar_date, open, high, low, close, raw_close, volume, fetch_id, fetched_at
FROM (
  SELECT upper(trim(ticker)) AS ticker, bar_date, open, high, low,
         coalesce(adj_close, close) AS close, close AS raw_close, volume, fetch_id, fetched_at,
         row_number() OVER (PARTITION BY upper(trim(ticker)), bar_date
                            ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM price_bars
  WHERE close IS NOT NULL AND close > 0
    AND NOT coalesce(high < low, false)
    AND NOT coalesce(volume < 0, false)
) t
WHERE rn = 1
