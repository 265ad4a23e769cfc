-- uses: priced_quotes, dashboard_kpis
SELECT payload_id, series, received_at, price, rolling_7d_avg AS trend, 100 * (price - trend) / trend AS deviation_pct
FROM priced_quotes JOIN dashboard_kpis USING (series)
WHERE trend > 0 AND abs(deviation_pct) > 10
