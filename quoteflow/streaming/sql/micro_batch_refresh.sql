-- uses: bronze_ingest
WITH bronze AS (FROM bronze_ingest) SELECT * FROM ({symbol_status})
