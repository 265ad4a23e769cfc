-- uses: gold_history_export
SELECT series, trade_date, position, avg_price FROM gold_history_export WHERE position <= 5
