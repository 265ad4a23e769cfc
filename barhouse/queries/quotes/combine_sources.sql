-- uses: cleaned_lines, quote_bars
SELECT 'archive' AS source, line_no AS source_ref, series, ts, open, high, low, close, volume, weighted_price
FROM cleaned_lines
UNION ALL
SELECT 'live', * FROM quote_bars
