-- uses: bronze, ingest_quote_batch
WITH everything AS (
    FROM bronze UNION ALL BY NAME SELECT *, TIMESTAMP 'infinity' AS ingestion_timestamp FROM ingest_quote_batch)
SELECT * FROM (WITH bronze AS (FROM everything) FROM ({symbol_status}))
