SELECT series, count(*) AS bars, count(*) - count(close) AS null_closes, null_closes = 0 AS passed,
       if(passed, NULL, 'QUALITY ALERT: Found ' || null_closes || ' null prices!') AS message
FROM bronze_bars
GROUP BY series
