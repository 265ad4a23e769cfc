-- uses: gold_history_export
SELECT series, trade_date, avg_price AS current_price, price_change, rolling_7d_avg, daily_volatility_pct, volatility_change,
       count(*) OVER (PARTITION BY series) AS total_days
FROM gold_history_export
QUALIFY position = 1
