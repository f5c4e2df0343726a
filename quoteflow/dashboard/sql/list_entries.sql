-- Each watchlist's distinct symbols.
SELECT DISTINCT watchlist_id, symbol FROM watchlists WHERE symbol IS NOT NULL
