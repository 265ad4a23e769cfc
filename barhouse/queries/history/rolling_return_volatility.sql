WITH log_returns AS (
    SELECT series, trade_date, ln(avg_price / lag(avg_price) OVER (PARTITION BY series ORDER BY trade_date)) AS log_return
    FROM silver_days
    WHERE avg_price > 0
)
SELECT *, (count(log_return) OVER frame)::INT AS returns_used,
       stddev_samp(log_return) OVER frame * 100 * sqrt(365) AS annual_volatility_pct
FROM log_returns
WINDOW frame AS (PARTITION BY series ORDER BY trade_date ROWS 29 PRECEDING)
