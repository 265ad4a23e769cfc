-- uses: daily_returns
SELECT a.series AS series_a, b.series AS series_b, count(*) AS common_days, corr(a.daily_return, b.daily_return) AS correlation
FROM daily_returns AS a JOIN daily_returns AS b ON a.trade_date = b.trade_date AND a.series < b.series
GROUP BY series_a, series_b
HAVING common_days >= 30 AND isfinite(correlation) AND correlation >= 0.8
