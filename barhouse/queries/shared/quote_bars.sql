-- uses: payload_members
SELECT payload_id, series, received_at AS ts, price AS open, high, low, price AS close, volume, price AS weighted_price
FROM payload_members
WHERE reason IS NULL
