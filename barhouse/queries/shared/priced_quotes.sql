-- uses: payload_members
SELECT payload_id, series, received_at, price FROM payload_members WHERE reason IS NULL AND price IS NOT NULL
