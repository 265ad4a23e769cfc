SELECT * EXCLUDE (loaded_at),
       CASE WHEN ts IS NULL THEN 'null_time'
            WHEN close IS NULL THEN 'null_close'
            WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR weighted_price <= 0 THEN 'price_not_positive'
            WHEN high < low THEN 'high_below_low'
            WHEN open > high OR close > high OR open < low OR close < low THEN 'outside_range'
            WHEN volume < 0 THEN 'negative_volume' END AS reason
FROM bronze_bars
WHERE reason IS NOT NULL
