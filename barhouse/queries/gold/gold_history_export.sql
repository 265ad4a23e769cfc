-- uses: gold_refresh
SELECT series, trade_date, (row_number() OVER (PARTITION BY series ORDER BY trade_date DESC))::INT AS position,
       avg_price, rolling_7d_avg, daily_volatility_pct,
       if(row_number() OVER by_day = 1, 0, avg_price - lag(avg_price) OVER by_day) AS price_change,
       if(row_number() OVER by_day = 1, 0, daily_volatility_pct - lag(daily_volatility_pct) OVER by_day) AS volatility_change
FROM gold_refresh
WINDOW by_day AS (PARTITION BY series ORDER BY trade_date)
