SELECT series, ts::DATE AS trade_date,
       max(high) AS daily_high, min(low) AS daily_low, avg(close) AS avg_price, sum(volume) AS total_volume,
       count(*) AS bars
FROM bronze_bars
WHERE ts IS NOT NULL
GROUP BY ALL
