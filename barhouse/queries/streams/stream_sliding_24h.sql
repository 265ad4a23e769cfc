-- uses: priced_quotes
SELECT series, date_trunc('hour', received_at) - to_hours(back) AS window_start, count(*) AS quotes,
       max(price) AS high, min(price) AS low, avg(price) AS avg_price,
       100 * (high - low)::DOUBLE / nullif(avg_price, 0) AS volatility_pct
FROM priced_quotes, range(24) AS offsets(back)
GROUP BY series, window_start
