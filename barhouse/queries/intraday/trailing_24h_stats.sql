SELECT DISTINCT series, ts, max(high) OVER frame AS high_24h, min(low) OVER frame AS low_24h,
       sum(volume) OVER frame AS volume_24h, count(*) OVER frame AS bars_24h
FROM bronze_bars
WHERE ts IS NOT NULL
WINDOW frame AS (PARTITION BY series ORDER BY epoch_us(ts) RANGE 86399999999 PRECEDING)
