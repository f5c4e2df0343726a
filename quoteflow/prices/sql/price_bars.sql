-- uses: usable_quotes
SELECT symbol, bar_minutes, time_bucket(to_minutes(bar_minutes), timestamp) AS bar_start,
    arg_min(price, timestamp) AS open_price, max(price) AS high_price, min(price) AS low_price,
    arg_max(price, timestamp) AS close_price, arg_max(volume, timestamp) AS last_volume, count(*) AS quotes
FROM (SELECT *, unnest([5, 15, 60]) AS bar_minutes FROM usable_quotes)
GROUP BY ALL
