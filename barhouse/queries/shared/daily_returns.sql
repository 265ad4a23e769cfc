SELECT today.series, today.trade_date, today.avg_price / yesterday.avg_price - 1 AS daily_return
FROM silver_days AS today
JOIN silver_days AS yesterday ON yesterday.series = today.series AND yesterday.trade_date = today.trade_date - 1
WHERE today.avg_price > 0 AND yesterday.avg_price > 0
