WITH falls AS (
    SELECT *, max(avg_price) OVER (PARTITION BY series ORDER BY trade_date) AS peak, 100 * (peak - avg_price) / peak AS fall
    FROM silver_days
    WHERE avg_price > 0
), worst AS (
    SELECT series, fall AS drawdown_pct, if(fall > 0, trade_date, NULL) AS trough_date, if(fall > 0, peak, NULL) AS lost_peak
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY series ORDER BY fall DESC, trade_date) = 1
)
SELECT series, drawdown_pct, min(trade_date) FILTER (avg_price = lost_peak) AS peak_date, trough_date,
       min(trade_date) FILTER (trade_date > trough_date AND avg_price >= lost_peak) AS recovery_date
FROM worst JOIN falls USING (series)
GROUP BY ALL
