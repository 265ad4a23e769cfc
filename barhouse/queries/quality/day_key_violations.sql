SELECT series, trade_date, if(trade_date IS NULL, 'null_key', 'repeated_key') AS violation,
       count(*) AS row_count, count(DISTINCT revision_id) AS revisions
FROM day_restatements
GROUP BY series, trade_date
HAVING trade_date IS NULL OR count(*) > 1
