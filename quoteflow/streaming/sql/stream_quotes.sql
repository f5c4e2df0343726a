-- uses: ingest_quote_batch
SELECT * FROM ingest_quote_batch
