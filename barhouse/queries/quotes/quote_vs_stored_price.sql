-- uses: quote_bars
SELECT payload_id, quote.series, quote.ts AS received_at, quote.close AS price, bar.ts AS bar_ts, bar.close AS bar_close,
       100 * (quote.close - bar.close)::DOUBLE / nullif(bar.close, 0) AS deviation_pct
FROM quote_bars AS quote
LEFT JOIN bronze_bars AS bar
       ON bar.series = quote.series AND bar.close IS NOT NULL AND bar.ts < quote.ts AND bar.ts >= quote.ts - INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY payload_id, quote.series ORDER BY bar.ts DESC, bar.close DESC) = 1
