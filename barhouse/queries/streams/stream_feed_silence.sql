-- uses: priced_quotes
SELECT series, received_at AS last_seen, lead(received_at) OVER (PARTITION BY series ORDER BY received_at) AS resumed_at
FROM priced_quotes
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > last_seen + INTERVAL 6 HOURS
