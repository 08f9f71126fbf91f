-- uses: metrics
SELECT issue, subject, detail FROM (
  SELECT 'missing_values' AS issue, 'close' AS subject, count(*) FILTER (WHERE close IS NULL) AS detail FROM metrics
  UNION ALL SELECT 'missing_values', 'return_pct', count(*) FILTER (WHERE return_pct IS NULL) FROM metrics
  UNION ALL SELECT 'missing_values', 'realized_vol_20d', count(*) FILTER (WHERE realized_vol_20d IS NULL) FROM metrics
  UNION ALL SELECT 'targets_missing', 'target_return_next',
         CASE WHEN count(*) FILTER (WHERE target_return_next IS NULL) > 0.1 * count(*)
              THEN count(*) FILTER (WHERE target_return_next IS NULL) END FROM metrics
) x
WHERE detail > 0
UNION ALL
SELECT 'short_series', ticker, count(*) FROM metrics GROUP BY ticker HAVING count(*) < 200
