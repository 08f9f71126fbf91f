SELECT fetch_id, fetched_at, ticker, bar_date,
       CASE WHEN close IS NULL THEN 'close_missing'
            WHEN close <= 0 THEN 'close_not_positive'
            WHEN high < low THEN 'high_below_low'
            WHEN volume < 0 THEN 'volume_negative' END AS reason
FROM price_bars
WHERE close IS NULL OR close <= 0 OR coalesce(high < low, false) OR coalesce(volume < 0, false)
