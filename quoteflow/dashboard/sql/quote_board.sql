-- uses: list_entries, current_quotes
SELECT watchlist_id, symbol, printf('$%.2f', price) AS price, printf('%+.2f%%', change_percent) AS change,
    format('{:,}', volume) AS volume, timestamp
FROM list_entries JOIN current_quotes USING (symbol)
