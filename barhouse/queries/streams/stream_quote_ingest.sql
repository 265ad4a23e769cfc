-- uses: quote_bars
SELECT * FROM quote_bars
