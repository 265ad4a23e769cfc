-- uses: loaded_bronze
SELECT * FROM silver_days
UNION ALL BY NAME
SELECT series, ts::DATE AS trade_date,
       max(high) AS daily_high, min(low) AS daily_low, avg(close) AS avg_price, sum(volume) AS total_volume
FROM loaded_bronze AS bar
WHERE NOT blocked
  AND ts::DATE > (SELECT coalesce(max(trade_date), DATE '1900-01-01') FROM silver_days WHERE series = bar.series)
GROUP BY ALL
