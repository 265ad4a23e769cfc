-- uses: cleaned_lines
SELECT series, line_no, ts, open, high, low, close, volume, weighted_price, filled_fields FROM cleaned_lines
