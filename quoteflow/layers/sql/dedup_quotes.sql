-- uses: valid_quotes
SELECT * FROM valid_quotes
QUALIFY row_number() OVER (
    PARTITION BY symbol, timestamp
    ORDER BY ingestion_timestamp, price, volume, change_percent NULLS LAST, source, ingestion_date) = 1
