-- uses: requested_symbols, usable_quotes
SELECT request_id, asked.symbol, max(timestamp) AS quote_ts, arg_max(price, timestamp) AS price,
    coalesce(requested_at > max(timestamp) + refresh, true) AS is_stale
FROM requested_symbols AS asked
LEFT JOIN usable_quotes AS quote ON quote.symbol = asked.symbol AND ingestion_timestamp <= requested_at
GROUP BY request_id, asked.symbol, requested_at, refresh
