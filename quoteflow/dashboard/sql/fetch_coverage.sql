-- uses: current_quotes
SELECT watchlist_id, count(DISTINCT entry.symbol) AS requested, count(DISTINCT quote.symbol) AS fetched,
    max(timestamp) AS last_updated, strftime(max(timestamp), '%Y-%m-%d %H:%M:%S') AS last_updated_text
FROM watchlists AS entry LEFT JOIN current_quotes AS quote ON entry.symbol = quote.symbol
GROUP BY watchlist_id
