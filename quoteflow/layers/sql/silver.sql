-- All of Silver. DuckDB's stddev fails on NaN, so frames that hold one are set to NaN by hand.
-- uses: dedup_quotes
WITH figures AS (
    SELECT *,
        avg(price) OVER (series ROWS 4 PRECEDING) AS ma_5min,
        avg(price) OVER (series ROWS 14 PRECEDING) AS ma_15min,
        avg(price) OVER (series ROWS 59 PRECEDING) AS ma_1hr,
        avg(volume) OVER (series ROWS 59 PRECEDING) AS volume_avg_1hr,
        CASE WHEN row_number() OVER series = 1 THEN NULL
             WHEN NOT bool_and(isfinite(price)) OVER (series ROWS 59 PRECEDING) THEN 'NaN'::DOUBLE
             ELSE stddev_samp(if(isfinite(price), price, NULL)) OVER (series ROWS 59 PRECEDING)
        END AS price_stddev_1hr
    FROM dedup_quotes
    WINDOW series AS (PARTITION BY symbol ORDER BY timestamp))
SELECT *, 100 * price_stddev_1hr / ma_1hr AS volatility,
    CASE WHEN volume = 0 THEN 50 WHEN volatility < 50 THEN 100 ELSE 80 END AS data_quality_score
FROM figures
