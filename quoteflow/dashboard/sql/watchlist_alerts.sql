-- uses: list_entries, price_alerts
SELECT watchlist_id, symbol, alert_type, price, change_percent, timestamp
FROM list_entries JOIN price_alerts USING (symbol)
