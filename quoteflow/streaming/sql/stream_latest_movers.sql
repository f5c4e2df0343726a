-- uses: labelled_symbols
SELECT symbol, price, change_percent, volume, timestamp, movement_type FROM labelled_symbols
