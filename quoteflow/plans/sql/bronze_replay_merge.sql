-- uses: bronze, ingestion_metadata
SELECT DISTINCT * FROM ingestion_metadata AS offered
WHERE NOT EXISTS (
    FROM bronze
    WHERE symbol = offered.symbol AND timestamp = offered.timestamp AND price = offered.price
        AND volume = offered.volume AND change_percent IS NOT DISTINCT FROM offered.change_percent)
