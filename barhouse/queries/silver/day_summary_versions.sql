WITH versions AS (
    SELECT *, (row_number() OVER by_arrival)::INT AS version, lead(known_from) OVER by_arrival AS known_until
    FROM (SELECT DISTINCT series, ts::DATE AS trade_date, loaded_at::DATE AS known_from FROM bronze_bars)
    WINDOW by_arrival AS (PARTITION BY series, trade_date ORDER BY known_from)
)
SELECT series, trade_date, version, known_from, known_until, count(*) AS bars,
       max(high) AS daily_high, min(low) AS daily_low, avg(close) AS avg_price, sum(volume) AS total_volume
FROM versions JOIN bronze_bars USING (series)
WHERE ts::DATE = trade_date AND loaded_at::DATE <= known_from
GROUP BY ALL
