-- uses: correlated_pairs
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT series_a AS origin, series_b AS target FROM correlated_pairs
    UNION ALL
    SELECT series_b, series_a FROM correlated_pairs
), reach AS (
    SELECT series, series AS member FROM silver_days
    UNION
    SELECT series, target FROM reach JOIN edges ON origin = member
)
SELECT series, min(member) AS group_name, count(*) AS group_size, (SELECT count(*) FROM edges WHERE origin = series) AS links
FROM reach
GROUP BY series
