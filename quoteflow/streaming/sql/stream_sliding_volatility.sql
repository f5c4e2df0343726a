-- uses: usable_rows
WITH windowed AS (
    SELECT symbol, price,
        time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT symbol, timestamp, price FROM usable_rows))
SELECT symbol, window_start, count(*) AS quotes, avg(price) AS mean_price,
    100 * stddev_samp(price) / avg(price) AS volatility, coalesce(volatility > 5, false) AS is_high
FROM windowed
GROUP BY symbol, window_start
