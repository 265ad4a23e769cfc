-- uses: gold_refresh
SELECT series, trade_date, if(avg_price > rolling_7d_avg, 'up', 'down') AS direction,
       lag(trade_date) OVER by_day AS previous_date, avg_price, rolling_7d_avg
FROM gold_refresh
WHERE abs(avg_price - rolling_7d_avg) > 1e-9 * abs(rolling_7d_avg)
WINDOW by_day AS (PARTITION BY series ORDER BY trade_date)
QUALIFY direction != lag(direction) OVER by_day
