SELECT series, grain, time_bucket(width, ts) AS bucket_start,
       first(open ORDER BY ts, open) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY ts, close) FILTER (close IS NOT NULL) AS close,
       avg(close) AS avg_price, sum(volume) AS volume, count(*) AS bars
FROM bronze_bars, (VALUES ('5m', INTERVAL 5 MINUTES), ('1h', INTERVAL 1 HOUR), ('1d', INTERVAL 1 DAY)) AS grains(grain, width)
WHERE ts IS NOT NULL
GROUP BY series, grain, bucket_start
