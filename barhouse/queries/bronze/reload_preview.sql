-- uses: reload_ranges
WITH stored AS (
    SELECT batch_id, series, ts, count(*) AS bars,
           list_sort(list(DISTINCT [open, high, low, close, volume, weighted_price]::VARCHAR)) AS old_rows
    FROM reload_ranges JOIN bronze_bars USING (series)
    WHERE ts BETWEEN range_start AND range_end
    GROUP BY ALL
), offered AS (
    SELECT batch_id, series, ts,
           list_sort(list(DISTINCT [open, high, low, close, volume, weighted_price]::VARCHAR)) AS new_rows
    FROM reload_bars
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT batch_id, series, range_start, range_end, batch_rows,
       coalesce(sum(bars), 0)::BIGINT AS deleted_rows,
       count(*) FILTER (old_rows IS NULL) AS added_times,
       count(*) FILTER (new_rows IS NULL) AS lost_times,
       count(*) FILTER (old_rows != new_rows) AS changed_times
FROM stored FULL JOIN offered USING (batch_id, series, ts) JOIN reload_ranges USING (batch_id, series)
GROUP BY ALL
