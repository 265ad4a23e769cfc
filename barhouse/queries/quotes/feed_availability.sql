-- uses: payload_members
WITH requests AS (
    SELECT payload_id, received_at, received_at::DATE AS request_date, bool_or(reason IS NULL) AS good
    FROM payload_members
    GROUP BY ALL
), numbered AS (
    SELECT *, sum(good::INT) OVER (PARTITION BY request_date ORDER BY received_at, payload_id) AS run FROM requests
), measured AS (
    SELECT *, count(*) FILTER (NOT good) OVER (PARTITION BY request_date, run) AS failures FROM numbered
)
SELECT request_date, count(*) AS requests, count(*) FILTER (good) AS good_requests,
       100 * good_requests / requests AS availability_pct,
       1000 * good_requests >= 999 * requests AS meets_aim,
       max(failures) AS longest_failure_run
FROM measured
GROUP BY request_date
