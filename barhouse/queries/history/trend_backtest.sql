-- uses: gold_refresh
WITH signals AS (
    SELECT *, avg_price - rolling_7d_avg > 1e-9 * abs(rolling_7d_avg) AS signal FROM gold_refresh WHERE avg_price > 0
), steps AS (
    SELECT series, trade_date, avg_price, lag(avg_price) OVER by_day AS start_price,
           lag(signal, 2, false) OVER by_day AS held, lag(signal, 3, false) OVER by_day AS was_held
    FROM signals
    WINDOW by_day AS (PARTITION BY series ORDER BY trade_date)
)
SELECT series, count(*) AS steps, count(*) FILTER (held) AS held_steps,
       count(*) FILTER (held AND NOT was_held) AS entries,
       coalesce(product(avg_price / start_price) FILTER (held), 1) AS strategy_growth,
       arg_max(avg_price, trade_date) / arg_min(start_price, trade_date) AS hold_growth
FROM steps
WHERE start_price IS NOT NULL
GROUP BY series
