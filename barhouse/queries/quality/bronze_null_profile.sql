SELECT series, column_name, count(*) AS bars, count(*) FILTER (is_null) AS null_count, 100 * null_count / bars AS null_pct,
       min(loaded_at) FILTER (is_null) AS first_loaded_at, max(loaded_at) FILTER (is_null) AS last_loaded_at
FROM bronze_bars,
     (VALUES ('ts', ts IS NULL), ('open', open IS NULL), ('high', high IS NULL), ('low', low IS NULL),
             ('close', close IS NULL), ('volume', volume IS NULL), ('weighted_price', weighted_price IS NULL)
     ) AS cells(column_name, is_null)
GROUP BY series, column_name
