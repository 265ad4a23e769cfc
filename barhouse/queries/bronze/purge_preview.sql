-- uses: compared_days
SELECT series, trade_date, status, bars, expiring_bars, stored_avg, bronze_avg
FROM compared_days
JOIN (SELECT series, ts::DATE AS trade_date, count(*) AS expiring_bars
      FROM bronze_bars
      WHERE ts < TIMESTAMP '2024-03-01 12:00:00'
      GROUP BY ALL) USING (series, trade_date)
WHERE status != 'match'
