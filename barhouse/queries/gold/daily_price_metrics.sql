-- uses: bronze_days
SELECT *,
       avg(avg_price) OVER (PARTITION BY series ORDER BY trade_date ROWS 6 PRECEDING) AS rolling_7d_avg,
       100 * (daily_high - daily_low)::DOUBLE / nullif(avg_price, 0) AS daily_volatility_pct
FROM bronze_days
