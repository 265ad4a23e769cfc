SELECT batch_id, series, min(ts) AS range_start, max(ts) AS range_end, count(*) AS batch_rows
FROM reload_bars
WHERE ts IS NOT NULL
GROUP BY ALL
