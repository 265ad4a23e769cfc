-- uses: dashboard_oldest_days
SELECT series, trade_date, position, format('{:.2f}', avg_price) AS price_label, format('{:.2f}', rolling_7d_avg) AS trend_label
FROM dashboard_oldest_days
