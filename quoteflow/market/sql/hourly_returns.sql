-- Each symbol's log return for every clock hour that directly follows another hour with quotes.
-- uses: usable_quotes
WITH closes AS (
    SELECT symbol, date_trunc('hour', timestamp) AS hour_start, arg_max(price, timestamp) AS price
    FROM usable_quotes GROUP BY ALL)
SELECT closes.symbol, closes.hour_start, ln(closes.price / earlier.price) AS log_return
FROM closes
JOIN closes AS earlier ON earlier.symbol = closes.symbol AND earlier.hour_start + INTERVAL 1 HOUR = closes.hour_start
