-- uses: requested_symbols, usable_rows
SELECT request_id, symbol, min(timestamp) AS quote_ts, first(price ORDER BY timestamp, price) AS price
FROM requested_symbols JOIN usable_rows USING (symbol)
WHERE timestamp >= requested_at AND timestamp < requested_at + refresh
GROUP BY ALL
