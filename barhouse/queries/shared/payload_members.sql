WITH payloads AS (
    SELECT DISTINCT *,
           CASE WHEN status IS NULL OR status >= 400 THEN 'http_error'
                WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json_object'
                WHEN json_type(body) != 'OBJECT' THEN 'not_json_object'
                WHEN len(json_keys(body)) = 0 THEN 'no_instrument' END AS payload_fault
    FROM quote_payloads
), boxed AS (
    -- Each number is boxed as {"#": "its text"}, which keeps it from passing through a double.
    SELECT *, if(payload_fault IS NULL, regexp_replace(body, '("\s*:\s*)(-?[0-9][-+.0-9eE]*)', '\1{"#":"\2"}', 'g'), '{}') AS document
    FROM payloads
), members AS (
    SELECT payload_id, received_at, status, member.key AS series,
           json_extract(member.value, ['/usd', '/usd_24h_high', '/usd_24h_low', '/usd_24h_vol']) AS figures,
           try_cast(figures[1] ->> '/#' AS DECIMAL(18, 8)) AS price,
           try_cast(figures[2] ->> '/#' AS DECIMAL(18, 8)) AS high,
           try_cast(figures[3] ->> '/#' AS DECIMAL(18, 8)) AS low,
           try_cast(figures[4] ->> '/#' AS DECIMAL(28, 10)) AS volume
    FROM boxed, json_each(document) AS member
    QUALIFY row_number() OVER (PARTITION BY payload_id, member.key ORDER BY member.id DESC) = 1
)
SELECT * EXCLUDE (figures),
       CASE WHEN coalesce(list_count(figures), 0) < 4 THEN 'missing_key'
            WHEN list_count([price, high, low, volume]) < len(list_filter(figures, lambda figure: json_type(figure) != 'NULL'))
            THEN 'bad_value' END AS reason
FROM members
UNION ALL BY NAME
SELECT payload_id, received_at, status, payload_fault AS reason FROM payloads WHERE payload_fault IS NOT NULL
