-- uses: usable_quotes
SELECT symbol, timestamp,
    avg(price) OVER (series RANGE 299999999 PRECEDING) AS ma_5min,
    avg(price) OVER (series RANGE 899999999 PRECEDING) AS ma_15min,
    avg(price) OVER (series RANGE 3599999999 PRECEDING) AS ma_1hr,
    count(*) OVER (series RANGE 3599999999 PRECEDING) AS quotes_1hr,
    avg(volume) OVER (series RANGE 3599999999 PRECEDING) AS volume_avg_1hr,
    100 * stddev_samp(price) OVER (series RANGE 3599999999 PRECEDING) / ma_1hr AS volatility
FROM usable_quotes
WINDOW series AS (PARTITION BY symbol ORDER BY epoch_us(timestamp))
