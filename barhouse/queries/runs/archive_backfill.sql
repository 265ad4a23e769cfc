-- uses: cleaned_lines
WITH days AS (
    SELECT series, ts::DATE AS trade_date,
           max(high) AS daily_high, min(low) AS daily_low, avg(close) AS avg_price, sum(volume) AS total_volume
    FROM cleaned_lines
    WHERE series NOT IN (SELECT series FROM cleaned_lines WHERE close IS NULL)
    GROUP BY ALL
)
SELECT *,
       avg(avg_price) OVER (PARTITION BY series ORDER BY trade_date ROWS 6 PRECEDING) AS rolling_7d_avg,
       100 * (daily_high - daily_low)::DOUBLE / nullif(avg_price, 0) AS daily_volatility_pct
FROM days
