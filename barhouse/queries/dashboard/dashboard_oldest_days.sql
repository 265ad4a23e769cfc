-- uses: gold_refresh
SELECT series, trade_date, (row_number() OVER (PARTITION BY series ORDER BY trade_date DESC))::INT AS position,
       avg_price, rolling_7d_avg
FROM (SELECT * FROM gold_refresh QUALIFY row_number() OVER (PARTITION BY series ORDER BY trade_date) <= 10)
