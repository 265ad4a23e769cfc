WITH placed AS (
    SELECT *, epoch_us(ts)::HUGEINT AS micros,
           (200 * (micros - min(micros) OVER whole) // (max(micros) OVER whole - min(micros) OVER whole + 1))::INT AS bucket
    FROM bronze_bars
    WHERE ts IS NOT NULL AND close IS NOT NULL
    WINDOW whole AS (PARTITION BY series)
)
SELECT series, bucket, first(ts ORDER BY close, ts) AS min_ts, min(close) AS min_close,
       first(ts ORDER BY close DESC, ts) AS max_ts, max(close) AS max_close, count(*) AS bars
FROM placed
GROUP BY ALL
