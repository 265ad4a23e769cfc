WITH RECURSIVE prices AS MATERIALIZED (
    SELECT series, ts, avg(close) AS price, row_number() OVER (PARTITION BY series ORDER BY ts) AS step
    FROM bronze_bars
    WHERE ts IS NOT NULL AND close IS NOT NULL
    GROUP BY series, ts
), averages AS (
    SELECT *, price AS ema_fast, price AS ema_slow FROM prices WHERE step = 1
    UNION ALL
    SELECT prices.*, ema_fast + 2 / 13 * (prices.price - ema_fast), ema_slow + 2 / 27 * (prices.price - ema_slow)
    FROM averages JOIN prices ON prices.series = averages.series AND prices.step = averages.step + 1
)
SELECT * EXCLUDE (step) FROM averages
