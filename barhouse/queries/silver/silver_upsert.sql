WITH winners AS (
    SELECT * EXCLUDE (revision_id)
    FROM day_restatements
    WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series, trade_date ORDER BY revision_id DESC) = 1
)
SELECT *, 'kept' AS action FROM silver_days ANTI JOIN winners USING (series, trade_date)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN silver_days USING (series, trade_date)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN silver_days USING (series, trade_date)
