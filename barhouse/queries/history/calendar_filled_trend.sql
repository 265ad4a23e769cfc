WITH calendar AS (
    SELECT series, unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS trade_date
    FROM silver_days
    GROUP BY series
)
SELECT series, trade_date, stored.series IS NULL AS is_gap,
       last_value(avg_price IGNORE NULLS) OVER by_day AS price,
       (trade_date - max(trade_date) FILTER (avg_price IS NOT NULL) OVER by_day)::INT AS price_age,
       avg(avg_price) OVER (by_day ROWS 6 PRECEDING) AS calendar_7d_avg
FROM calendar LEFT JOIN silver_days AS stored USING (series, trade_date)
WINDOW by_day AS (PARTITION BY series ORDER BY trade_date)
