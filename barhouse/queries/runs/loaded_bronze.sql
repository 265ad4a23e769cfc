-- uses: archive_load, quote_bars
SELECT *, bool_or(close IS NULL) OVER (PARTITION BY series) AS blocked
FROM (
    SELECT * FROM archive_load
    UNION ALL
    SELECT * EXCLUDE (payload_id) FROM quote_bars ANTI JOIN archive_load USING (series, ts)
)
