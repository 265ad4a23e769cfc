-- uses: bronze_days
SELECT *
FROM bronze_days AS fresh ANTI JOIN silver_days USING (series, trade_date)
WHERE trade_date <= (SELECT coalesce(max(trade_date), DATE '1900-01-01') FROM silver_days WHERE series = fresh.series)
