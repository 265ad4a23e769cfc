WITH times AS (
    SELECT series, ts, max(COLUMNS(['open', 'high', 'low', 'close', 'weighted_price']))
    FROM bronze_bars
    WHERE ts IS NOT NULL
    GROUP BY series, ts
), earlier AS (
    SELECT series, ts, lag(COLUMNS(* EXCLUDE (series, ts)) IGNORE NULLS) OVER (PARTITION BY series ORDER BY ts) FROM times
)
SELECT series, ts,
       coalesce(bar.open, earlier.open) AS open,
       coalesce(bar.high, earlier.high) AS high,
       coalesce(bar.low, earlier.low) AS low,
       coalesce(bar.close, earlier.close) AS close,
       volume,
       coalesce(bar.weighted_price, earlier.weighted_price) AS weighted_price,
       (bar.open IS NULL AND earlier.open IS NOT NULL)
           OR (bar.high IS NULL AND earlier.high IS NOT NULL)
           OR (bar.low IS NULL AND earlier.low IS NOT NULL)
           OR (bar.close IS NULL AND earlier.close IS NOT NULL)
           OR (bar.weighted_price IS NULL AND earlier.weighted_price IS NOT NULL) AS repaired
FROM bronze_bars AS bar LEFT JOIN earlier USING (series, ts)
