-- uses: daily_returns, market_index
SELECT series, count(*) AS days,
       if(count(DISTINCT mean_return) > 1, regr_slope(daily_return, mean_return), NULL) AS beta,
       if(beta IS NULL, NULL, regr_intercept(daily_return, mean_return)) AS alpha,
       if(beta IS NULL OR count(DISTINCT daily_return) = 1, NULL, corr(daily_return, mean_return)) AS correlation
FROM daily_returns JOIN market_index USING (trade_date)
GROUP BY series
HAVING count(*) >= 30
