WITH marks AS (
    SELECT series, coalesce(max(trade_date), DATE '1900-01-01') AS mark
    FROM (SELECT series, trade_date FROM silver_days UNION ALL SELECT series, NULL FROM bronze_bars)
    GROUP BY series
), bars AS (
    SELECT bar.series, ts::DATE AS bar_date, ts IS NULL AS undated, stored.series IS NULL AS unsummarised
    FROM bronze_bars AS bar
    LEFT JOIN silver_days AS stored ON stored.series = bar.series AND stored.trade_date = ts::DATE
)
SELECT series, mark,
       count(*) FILTER (bar_date > mark) AS pending_bars,
       count(DISTINCT bar_date) FILTER (bar_date > mark) AS pending_days,
       count(*) FILTER (bar_date <= mark AND unsummarised) AS skipped_bars,
       count(DISTINCT bar_date) FILTER (bar_date <= mark AND unsummarised) AS skipped_days,
       count(*) FILTER (undated) AS undated_bars
FROM marks LEFT JOIN bars USING (series)
GROUP BY series, mark
