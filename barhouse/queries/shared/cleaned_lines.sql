-- uses: typed_lines
WITH filled AS (
    SELECT series, line_no, width, volume IS NOT NULL AS volume_reported,
           list_count([epoch(ts), open, high, low, close, volume, weighted_price]) AS given_fields,
           last_value(COLUMNS(* EXCLUDE (series, line_no, width)) IGNORE NULLS) OVER (PARTITION BY series ORDER BY line_no)
    FROM typed_lines
)
SELECT *, (width - given_fields)::INT AS filled_fields,
       (row_number() OVER (PARTITION BY series ORDER BY line_no DESC))::INT AS from_end
FROM filled
WHERE list_count([epoch(ts), open, high, low, close, volume, weighted_price]) = width
