-- uses: bronze_days
SELECT * FROM silver_days
UNION ALL BY NAME
SELECT * EXCLUDE (bars)
FROM bronze_days AS fresh
WHERE trade_date > (SELECT coalesce(max(trade_date), DATE '1900-01-01') FROM silver_days WHERE series = fresh.series)
