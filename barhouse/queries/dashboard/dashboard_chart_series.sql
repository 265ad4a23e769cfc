-- uses: gold_refresh
SELECT series, 'avg_price' AS metric, trade_date, avg_price AS value FROM gold_refresh
UNION ALL
SELECT series, 'rolling_7d_avg', trade_date, rolling_7d_avg FROM gold_refresh WHERE rolling_7d_avg IS NOT NULL
UNION ALL
SELECT series, 'daily_volatility_pct', trade_date, daily_volatility_pct FROM gold_refresh
