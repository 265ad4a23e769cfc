-- uses: archive_fields
SELECT series, line_no, width,
       make_timestamp((max(epoch_seconds) FILTER (name = 'Timestamp') * 1000000)::BIGINT) AS ts,
       max(price) FILTER (name = 'Open') AS open,
       max(price) FILTER (name = 'High') AS high,
       max(price) FILTER (name = 'Low') AS low,
       max(price) FILTER (name = 'Close') AS close,
       max(amount) FILTER (name = 'Volume') AS volume,
       max(price) FILTER (name = 'Weighted_Price') AS weighted_price
FROM archive_fields
GROUP BY series, line_no, width
HAVING count(fault) = 0 AND NOT bool_or(too_wide)
