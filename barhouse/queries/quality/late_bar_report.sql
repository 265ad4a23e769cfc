WITH ranked AS (
    SELECT *, (epoch_us(loaded_at) - epoch_us(ts)) / 1e6 AS delay,
           row_number() OVER (PARTITION BY series ORDER BY delay) AS place, count(*) OVER (PARTITION BY series) AS bars
    FROM bronze_bars
    WHERE ts IS NOT NULL
)
SELECT series, bars, count(*) FILTER (delay < 0) AS ahead_bars, count(*) FILTER (loaded_at::DATE > ts::DATE) AS late_bars,
       max(delay) FILTER (place = ceil(bars / 2)) AS median_delay,
       max(delay) FILTER (place = ceil(99 * bars / 100)) AS p99_delay,
       max(delay) AS max_delay
FROM ranked
GROUP BY series, bars
