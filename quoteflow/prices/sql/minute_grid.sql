-- uses: usable_quotes
WITH quoted AS (
    SELECT symbol, date_trunc('minute', timestamp) AS quoted_minute, arg_max(price, timestamp) AS price,
        max(timestamp) AS quote_ts, count(*) AS quotes
    FROM usable_quotes GROUP BY ALL),
grid AS (
    SELECT symbol, unnest(generate_series(min(quoted_minute), max(quoted_minute), INTERVAL 1 MINUTE)) AS minute_start
    FROM quoted GROUP BY symbol, quoted_minute::DATE)
SELECT grid.symbol, minute_start, price, quote_ts, if(quoted_minute = minute_start, quotes, 0) AS quotes
FROM grid ASOF JOIN quoted ON grid.symbol = quoted.symbol AND minute_start >= quoted_minute
