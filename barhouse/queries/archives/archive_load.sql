-- uses: cleaned_lines, archive_load_manifest
SELECT series, ts, open, high, low, close, volume, weighted_price
FROM bronze_bars LEFT JOIN archive_load_manifest USING (series)
WHERE (ts BETWEEN range_start AND range_end) IS NOT TRUE
UNION ALL
SELECT series, ts, open, high, low, close, volume, weighted_price FROM cleaned_lines WHERE from_end <= 100000
