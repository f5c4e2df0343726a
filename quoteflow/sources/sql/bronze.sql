-- Bronze with plain UTC times, so that nothing depends on the session's time zone.
SELECT * REPLACE (
    make_timestamp(epoch_us(timestamp)) AS timestamp,
    make_timestamp(epoch_us(ingestion_timestamp)) AS ingestion_timestamp)
FROM bronze_quotes
