WITH replies AS (
    SELECT DISTINCT payload_id, received_at, if(status < 400 AND json_valid(body), body, '{}')::JSON AS reply
    FROM roster_payloads
), judged AS (
    SELECT *, (json_type(reply, '/number') IN ('BIGINT', 'UBIGINT') AND try_cast(reply ->> '/number' AS INT) IS NOT NULL
               AND json_type(reply, '/people') = 'ARRAY') IS NOT TRUE AS used_fallback
    FROM replies
)
SELECT payload_id, received_at, used_fallback,
       if(used_fallback, 12, try_cast(reply ->> '/number' AS INT)) AS stated_number,
       if(used_fallback,
          list_transform(range(1, 13), lambda n: {name: 'Crew ' || n, craft: if(n <= 9, 'Station A', 'Station B')}),
          list_transform(json_extract(reply, '$.people[*]'), lambda person: {
              name: if(json_type(person, '/name') = 'VARCHAR', person ->> '/name', NULL),
              craft: if(json_type(person, '/craft') = 'VARCHAR', person ->> '/craft', NULL)
          })) AS people
FROM judged
