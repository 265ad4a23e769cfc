-- uses: cleaned_lines
SELECT series, line_no, from_end, ts, open, high, low, close, volume, weighted_price
FROM cleaned_lines
WHERE from_end <= 100
