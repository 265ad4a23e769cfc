-- uses: quote_bars
SELECT * EXCLUDE (loaded_at) FROM bronze_bars
UNION ALL
SELECT * EXCLUDE (payload_id) FROM quote_bars ANTI JOIN bronze_bars USING (series, ts)
