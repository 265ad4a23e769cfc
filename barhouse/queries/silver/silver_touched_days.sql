-- uses: bronze_days
WITH touched AS (
    SELECT series, ts::DATE AS trade_date FROM bronze_bars WHERE loaded_at >= TIMESTAMP '2024-03-25'
    EXCEPT
    SELECT series, trade_date FROM silver_days WHERE trade_date <= DATE '2024-03-01'
)
SELECT *, false AS recomputed FROM silver_days ANTI JOIN touched USING (series, trade_date)
UNION ALL
SELECT * EXCLUDE (bars), true FROM bronze_days SEMI JOIN touched USING (series, trade_date)
