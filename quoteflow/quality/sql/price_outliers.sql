-- uses: usable_quotes
SELECT symbol, timestamp, price, median(price) OVER earlier AS median_price,
    CASE WHEN price > 2 * median_price THEN 'high' WHEN price < median_price / 2 THEN 'low' END AS direction
FROM usable_quotes
WINDOW earlier AS (PARTITION BY symbol ORDER BY timestamp ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 15 AND direction IS NOT NULL
