-- uses: list_entries, usable_quotes
WITH changes AS (
    SELECT symbol, quote_date, arg_max(change_percent, timestamp) AS change
    FROM usable_quotes WHERE isfinite(change_percent) GROUP BY ALL)
SELECT watchlist_id, quote_date, count(*) AS symbols,
    count(*) FILTER (change > 0) AS gainers, count(*) FILTER (change < 0) AS losers,
    first(symbol ORDER BY change DESC, symbol) AS best_symbol, max(change) AS best_change,
    first(symbol ORDER BY change, symbol) AS worst_symbol, min(change) AS worst_change
FROM list_entries JOIN changes USING (symbol)
GROUP BY ALL
