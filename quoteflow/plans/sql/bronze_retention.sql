-- uses: bronze
WITH earlier AS (FROM bronze WHERE ingestion_timestamp < TIMESTAMP '2024-03-05 00:00:00'),
quotes AS (WITH bronze AS (FROM earlier) FROM ({dedup_quotes}))
SELECT * FROM bronze WHERE ingestion_timestamp >= TIMESTAMP '2024-03-05 00:00:00'
UNION ALL
SELECT * FROM quotes QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) <= 60
