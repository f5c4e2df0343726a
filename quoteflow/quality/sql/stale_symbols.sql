-- uses: bronze
WITH symbols AS (
    SELECT symbol, max(timestamp) AS last_polled, max(timestamp) FILTER (price > 0 AND volume >= 0) AS last_valid,
        max(max(timestamp)) OVER () - INTERVAL 1 HOUR AS oldest_fresh
    FROM bronze GROUP BY symbol)
SELECT symbol, last_polled, last_valid,
    CASE WHEN last_valid IS NULL THEN 'never_valid' WHEN last_polled < oldest_fresh THEN 'silent'
         ELSE 'invalid_only' END AS status
FROM symbols
WHERE last_valid IS NULL OR last_valid < oldest_fresh
