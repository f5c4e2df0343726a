-- uses: valid_quotes
SELECT symbol, timestamp, count(*) AS copies, count(DISTINCT (price, volume, change_percent)) AS versions,
    min(price) AS min_price, max(price) AS max_price,
    min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM valid_quotes
GROUP BY symbol, timestamp
HAVING versions > 1
