-- uses: labelled_symbols
SELECT symbol, price, change_percent, volume, ma_1hr, volatility, timestamp FROM labelled_symbols
