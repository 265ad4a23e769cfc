-- uses: dashboard_kpis
SELECT series,
       format('${:,.2f}', current_price) AS price_label,
       format('{:,.2f}', price_change) AS price_change_label,
       coalesce(format('${:,.2f}', rolling_7d_avg), 'Calculating...') AS trend_label,
       format('{:.2f}%', daily_volatility_pct) AS volatility_label,
       format('{:.2f}%', volatility_change) AS volatility_change_label,
       total_days || ' Days' AS days_label
FROM dashboard_kpis
