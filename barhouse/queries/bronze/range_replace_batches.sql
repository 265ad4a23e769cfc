-- uses: reload_ranges
SELECT series, ts, open, high, low, close, volume, weighted_price
FROM (SELECT * FROM bronze_bars UNION ALL BY NAME SELECT * FROM reload_bars WHERE ts IS NOT NULL) AS bar
WHERE NOT EXISTS (
    SELECT 1
    FROM reload_ranges AS later
    WHERE later.series = bar.series AND bar.ts BETWEEN range_start AND range_end
      AND (bar.batch_id IS NULL OR later.batch_id > bar.batch_id)
)
