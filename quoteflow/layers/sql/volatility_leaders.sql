-- uses: labelled_symbols
SELECT row_number() OVER (ORDER BY volatility DESC, symbol) AS position, symbol, price, volatility_pct, volume
FROM labelled_symbols
WHERE volatility IS NOT NULL
