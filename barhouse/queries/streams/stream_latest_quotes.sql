-- uses: priced_quotes
SELECT series, payload_id, received_at, price, lead(price) OVER newest_first AS previous_price,
       coalesce(price::DECIMAL(19, 8) - previous_price, 0)::DECIMAL(19, 8) AS price_change
FROM priced_quotes
WINDOW newest_first AS (PARTITION BY series ORDER BY received_at DESC, payload_id DESC)
QUALIFY row_number() OVER newest_first = 1
