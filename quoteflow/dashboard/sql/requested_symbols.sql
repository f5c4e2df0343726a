-- One row per request and symbol on its list.
-- uses: requests, list_entries
SELECT request_id, symbol, requested_at, to_seconds(coalesce(refresh_seconds, 60)) AS refresh
FROM requests JOIN list_entries USING (watchlist_id)
