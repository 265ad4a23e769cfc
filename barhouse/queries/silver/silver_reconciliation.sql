-- uses: compared_days
SELECT * FROM compared_days WHERE trade_date > DATE '2024-03-01'
