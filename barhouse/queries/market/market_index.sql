-- uses: daily_returns
SELECT trade_date, count(*) AS members,
       count(*) FILTER (daily_return > 0) AS rising, count(*) FILTER (daily_return < 0) AS falling,
       avg(daily_return) AS mean_return, 100 * product(1 + mean_return) OVER (ORDER BY trade_date) AS index_level
FROM daily_returns
GROUP BY trade_date
