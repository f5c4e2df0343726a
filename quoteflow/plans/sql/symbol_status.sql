-- What Gold says about each symbol, and how many Silver rows stand behind it.
-- uses: labelled_symbols
SELECT symbol, silver_rows, price, change_percent, timestamp, volatility, movement_type, alert_type
FROM labelled_symbols
