-- uses: bronze_retention, reload_ranges
WITH marked AS (
    SELECT *, EXISTS (
        SELECT 1
        FROM reload_ranges AS later
        WHERE later.series = bar.series AND bar.ts BETWEEN range_start AND range_end
          AND (bar.batch_id IS NULL OR later.batch_id > bar.batch_id)
    ) AS deleted, ts::DATE AS trade_date
    FROM (SELECT * FROM bronze_retention UNION ALL BY NAME SELECT * FROM reload_bars) AS bar
    WHERE ts IS NOT NULL
), touched AS (
    SELECT series, trade_date FROM marked WHERE deleted OR batch_id IS NOT NULL
    EXCEPT
    SELECT series, trade_date FROM silver_days WHERE trade_date <= DATE '2024-03-01'
), reloaded AS (
    SELECT *, 'kept' AS source FROM silver_days ANTI JOIN touched USING (series, trade_date)
    UNION ALL
    SELECT series, trade_date, max(high), min(low), avg(close), sum(volume), 'reloaded'
    FROM marked SEMI JOIN touched USING (series, trade_date)
    WHERE NOT deleted
    GROUP BY series, trade_date
), winners AS (
    SELECT * EXCLUDE (revision_id), 'restated' AS source
    FROM day_restatements
    WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series, trade_date ORDER BY revision_id DESC) = 1
)
SELECT * EXCLUDE (source),
       avg(avg_price) OVER (PARTITION BY series ORDER BY trade_date ROWS 6 PRECEDING) AS rolling_7d_avg,
       100 * (daily_high - daily_low)::DOUBLE / nullif(avg_price, 0) AS daily_volatility_pct, source
FROM (SELECT * FROM reloaded ANTI JOIN winners USING (series, trade_date) UNION ALL SELECT * FROM winners)
