SELECT *
FROM (VALUES (1, 'bronze', true, 0),
             (1, 'silver', false, (SELECT count(*) FROM silver_days)),
             (1, 'gold', true, 0),
             (2, 'bronze', false, (SELECT count(*) FROM bronze_bars)),
             (2, 'silver', false, (SELECT count(*) FROM silver_days)),
             (2, 'gold', false, 0)) AS layers(run, layer, created, row_count)
