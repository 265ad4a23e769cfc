WITH holds AS (
    SELECT series, ts::DATE AS trade_date, avg(close) AS price,
           epoch_us(coalesce(lead(ts) OVER (PARTITION BY series, trade_date ORDER BY ts), trade_date + 1)) - epoch_us(ts) AS held
    FROM bronze_bars
    WHERE close IS NOT NULL
    GROUP BY series, ts
), timed AS (
    SELECT series, trade_date, sum(price * held) / sum(held) AS twap FROM holds GROUP BY ALL
), days AS (
    SELECT series, ts::DATE AS trade_date, avg(close) AS avg_price,
           sum(coalesce(weighted_price, close)::DOUBLE * volume) FILTER (volume > 0)
               / sum(volume) FILTER (volume > 0 AND coalesce(weighted_price, close) IS NOT NULL) AS vwap
    FROM bronze_bars
    WHERE ts IS NOT NULL
    GROUP BY series, trade_date
)
SELECT * FROM days LEFT JOIN timed USING (series, trade_date)
