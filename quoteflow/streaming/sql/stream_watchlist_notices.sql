-- uses: list_entries, usable_rows
WITH firsts AS (
    SELECT symbol, quote_date, if(change_percent > 3, 'SPIKE', 'DROP') AS alert_type,
        min(timestamp) AS first_ts, first(price ORDER BY timestamp, price) AS price
    FROM usable_rows WHERE abs(change_percent) > 3 GROUP BY ALL)
SELECT watchlist_id, firsts.* FROM list_entries JOIN firsts USING (symbol)
