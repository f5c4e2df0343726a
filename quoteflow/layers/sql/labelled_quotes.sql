-- Every usable quote with its rolling figures, movement class and alert.
-- uses: usable_quotes
WITH figures AS (
    SELECT *, row_number() OVER series AS nth,
        avg(price) OVER (series ROWS 4 PRECEDING) AS ma_5min,
        avg(price) OVER (series ROWS 14 PRECEDING) AS ma_15min,
        avg(price) OVER (series ROWS 59 PRECEDING) AS ma_1hr,
        stddev_samp(price) OVER (series ROWS 59 PRECEDING) AS price_stddev_1hr
    FROM usable_quotes
    WINDOW series AS (PARTITION BY symbol ORDER BY timestamp))
SELECT *, 100 * price_stddev_1hr / ma_1hr AS volatility,
    CASE WHEN change_percent > 2 THEN 'Strong Gainer' WHEN change_percent > 0 THEN 'Gainer'
         WHEN change_percent < -2 THEN 'Strong Loser' WHEN change_percent < 0 THEN 'Loser'
         ELSE 'Neutral' END AS movement_type,
    CASE WHEN change_percent > 3 THEN 'SPIKE' WHEN change_percent < -3 THEN 'DROP'
         WHEN volatility > 5 THEN 'HIGH_VOLATILITY' END AS alert_type
FROM figures
