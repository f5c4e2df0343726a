-- uses: labelled_symbols
SELECT symbol, price, change_percent, volume, ma_1hr, volatility, timestamp, alert_type, alert_timestamp
FROM labelled_symbols
WHERE alert_type IS NOT NULL
