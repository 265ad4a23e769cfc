-- uses: bronze_days
SELECT series, trade_date,
       CASE WHEN stored.series IS NULL THEN 'not_in_silver'
            WHEN fresh.series IS NULL THEN 'not_in_bronze'
            WHEN stored.daily_high IS NOT DISTINCT FROM fresh.daily_high
                 AND stored.daily_low IS NOT DISTINCT FROM fresh.daily_low
                 AND stored.total_volume IS NOT DISTINCT FROM fresh.total_volume
                 AND (stored.avg_price IS NOT DISTINCT FROM fresh.avg_price
                      OR abs(stored.avg_price - fresh.avg_price)
                         <= 1e-9 * greatest(abs(stored.avg_price), abs(fresh.avg_price)))
            THEN 'match'
            ELSE 'differs' END AS status,
       coalesce(bars, 0) AS bars,
       stored.avg_price AS stored_avg, fresh.avg_price AS bronze_avg,
       stored.total_volume AS stored_volume, fresh.total_volume AS bronze_volume
FROM silver_days AS stored FULL JOIN bronze_days AS fresh USING (series, trade_date)
