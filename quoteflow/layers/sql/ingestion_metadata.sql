-- uses: typed_quote_batch
SELECT *, TIMESTAMP '2024-03-11 22:00:00' AS ingestion_timestamp, DATE '2024-03-11' AS ingestion_date,
    'quote_api' AS source
FROM typed_quote_batch
