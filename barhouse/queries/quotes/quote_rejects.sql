-- uses: payload_members
SELECT payload_id, series, received_at, status, reason FROM payload_members WHERE reason IS NOT NULL
