-- uses: bronze
SELECT row_number() OVER (
    ORDER BY timestamp DESC, symbol, ingestion_timestamp, price, volume, change_percent NULLS LAST,
        source, ingestion_date)::INTEGER AS position, *
FROM bronze
QUALIFY position <= 20
