SELECT series, lag(ts) OVER (PARTITION BY series ORDER BY ts) AS gap_start, ts AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM bronze_bars
WHERE ts IS NOT NULL
QUALIFY gap_end > gap_start + INTERVAL 1 HOUR
