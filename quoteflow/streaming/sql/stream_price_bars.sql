-- uses: usable_rows
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, timestamp) AS bar_start,
    first(price ORDER BY timestamp, price) AS open_price, max(price) AS high_price, min(price) AS low_price,
    first(price ORDER BY timestamp DESC, price) AS close_price, count(*) AS quotes
FROM (SELECT DISTINCT symbol, timestamp, price FROM usable_rows)
GROUP BY ALL
