SELECT series, grain, date_trunc(grain, trade_date)::DATE AS period_start,
       max(daily_high) AS period_high, min(daily_low) AS period_low, avg(avg_price) AS avg_price,
       sum(total_volume) AS total_volume, count(*) AS days,
       100 * (period_high - period_low)::DOUBLE / nullif(avg(avg_price), 0) AS volatility_pct
FROM silver_days, unnest(['week', 'month', 'year']) AS grains(grain)
GROUP BY series, grain, period_start
