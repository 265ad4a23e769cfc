-- uses: quote_bars
SELECT series, ts::DATE AS trade_date, count(*) AS quotes, sum(volume) AS summed_volume,
       last(volume ORDER BY ts, payload_id) AS last_volume,
       summed_volume::DOUBLE / nullif(last_volume::DOUBLE, 0) AS overcount_factor
FROM quote_bars
WHERE volume IS NOT NULL
GROUP BY series, trade_date
