-- uses: list_entries, current_quotes
SELECT watchlist_id, symbol, price, printf('$%.2f', price) AS price_label,
    volume, format('{:,}', volume) AS volume_label
FROM list_entries JOIN current_quotes USING (symbol)
