-- uses: loaded_bronze, extended_silver
WITH bars AS (
    SELECT series, count(*) AS bronze_rows, count(*) - count(close) AS null_closes,
           min(ts) AS oldest_ts, max(ts) AS newest_ts, sum(volume) AS bronze_volume
    FROM loaded_bronze
    WHERE blocked OR ts IS NULL OR ts >= TIMESTAMP '2024-03-01 12:00:00'
    GROUP BY series
), days AS (
    SELECT series, count(*) AS day_rows, max(trade_date) AS newest_day FROM extended_silver GROUP BY series
)
SELECT series, coalesce(bronze_rows, 0) AS bronze_rows, coalesce(null_closes, 0) AS null_closes,
       oldest_ts, newest_ts, bronze_volume,
       coalesce(day_rows, 0) AS silver_rows, coalesce(day_rows, 0) AS gold_rows, newest_day
FROM bars FULL JOIN days USING (series)
