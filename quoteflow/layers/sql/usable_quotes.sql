-- The quotes that analyses start from.
-- uses: usable_rows
SELECT * FROM usable_rows
QUALIFY row_number() OVER (
    PARTITION BY symbol, timestamp ORDER BY ingestion_timestamp, price, volume, change_percent NULLS LAST) = 1
