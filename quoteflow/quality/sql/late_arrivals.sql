-- uses: usable_quotes
SELECT symbol, timestamp, ingestion_timestamp,
    max(timestamp) OVER (
        PARTITION BY symbol ORDER BY epoch_us(ingestion_timestamp)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_known,
    epoch_us(newest_known) - epoch_us(timestamp) AS behind_us
FROM usable_quotes
QUALIFY newest_known > timestamp
