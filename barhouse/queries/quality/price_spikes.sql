WITH centred AS (
    SELECT series, ts, close, quantile_disc(close, 0.5) OVER (PARTITION BY series, ts::DATE) AS median_close,
           abs(close::DECIMAL(19, 8) - median_close)::DECIMAL(19, 8) AS deviation
    FROM bronze_bars
    WHERE ts IS NOT NULL AND close IS NOT NULL
)
SELECT * EXCLUDE (deviation), quantile_disc(deviation, 0.5) OVER (PARTITION BY series, ts::DATE) AS median_deviation
FROM centred
QUALIFY deviation > 10 * median_deviation AND 10 * deviation > abs(median_close)
