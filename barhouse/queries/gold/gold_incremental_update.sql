-- uses: silver_upsert
SELECT series, trade_date, avg_price,
       avg(avg_price) OVER (PARTITION BY series ORDER BY trade_date ROWS 6 PRECEDING) AS rolling_7d_avg,
       100 * (daily_high - daily_low)::DOUBLE / nullif(avg_price, 0) AS daily_volatility_pct,
       action != 'kept' AS restated
FROM silver_upsert
QUALIFY bool_or(restated) OVER (PARTITION BY series ORDER BY trade_date ROWS 6 PRECEDING)
