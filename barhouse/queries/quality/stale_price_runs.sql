WITH times AS (
    SELECT series, ts, max(close) AS close FROM bronze_bars WHERE ts IS NOT NULL AND close IS NOT NULL GROUP BY series, ts
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY ts) - row_number() OVER (PARTITION BY series, close ORDER BY ts) AS run
    FROM times
)
SELECT series, min(ts) AS run_start, max(ts) AS run_end, close, count(*) AS times
FROM numbered
GROUP BY series, close, run
HAVING count(*) >= 5
