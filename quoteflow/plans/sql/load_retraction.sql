-- uses: bronze, dedup_quotes
WITH remaining AS (FROM bronze WHERE NOT (source = 'quote_api_spare' AND ingestion_date = DATE '2024-03-07')),
rebuilt AS (WITH bronze AS (FROM remaining) FROM ({silver})),
touched AS (
    SELECT symbol, timestamp, source = 'quote_api_spare' AND ingestion_date = DATE '2024-03-07' AS in_load
    FROM dedup_quotes
    QUALIFY bool_or(in_load) OVER (PARTITION BY symbol ORDER BY timestamp ROWS 59 PRECEDING))
SELECT symbol, timestamp, CASE WHEN price IS NULL THEN 'delete' WHEN in_load THEN 'replace' ELSE 'update' END AS action,
    price, volume, ma_1hr, volatility
FROM touched LEFT JOIN rebuilt USING (symbol, timestamp)
