WITH counted AS (
    SELECT *, ts::DATE + INTERVAL 25 HOURS AS deadline FROM bronze_bars WHERE ts <= loaded_at AND loaded_at < deadline
)
SELECT series, ts::DATE AS trade_date,
       max(high) AS daily_high, min(low) AS daily_low, avg(close) AS avg_price, sum(volume) AS total_volume,
       count(*) AS bars
FROM counted
WHERE deadline <= (SELECT max(ts) FROM counted)
GROUP BY ALL
