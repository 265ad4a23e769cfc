WITH slots AS (
    SELECT series, ts::DATE AS trade_date, time_bucket(INTERVAL 5 MINUTES, ts) AS slot, last(close ORDER BY ts, close) AS price
    FROM bronze_bars
    WHERE ts IS NOT NULL AND close > 0
    GROUP BY ALL
), steps AS (
    SELECT *, ln(price::DOUBLE / lag(price) OVER (PARTITION BY series, trade_date ORDER BY slot)) AS step FROM slots
)
SELECT series, trade_date, count(step) AS moves, 100 * sqrt(sum(step * step)) AS realized_pct FROM steps GROUP BY ALL
