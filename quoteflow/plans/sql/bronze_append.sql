-- uses: bronze, ingestion_metadata
SELECT * FROM bronze UNION ALL SELECT * FROM ingestion_metadata
