-- uses: daily_returns
SELECT trade_date, if(daily_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(daily_return) DESC, series))::INT AS position,
       series, 100 * daily_return AS return_pct
FROM daily_returns
WHERE daily_return != 0
QUALIFY position <= 5
