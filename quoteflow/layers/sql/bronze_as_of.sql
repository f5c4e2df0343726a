-- uses: bronze
SELECT * FROM bronze WHERE ingestion_timestamp <= TIMESTAMP '2024-03-05 18:00:00'
