-- A full rebuild in which new rows, ingested at infinity, lose against stored copies.
-- uses: bronze, typed_quote_batch
WITH everything AS (
    FROM bronze UNION ALL BY NAME SELECT *, TIMESTAMP 'infinity' AS ingestion_timestamp FROM typed_quote_batch),
rebuilt AS (
    WITH bronze AS (FROM everything) SELECT *, isinf(ingestion_timestamp) AS is_new FROM ({silver}))
SELECT symbol, timestamp, if(is_new, 'insert', 'update') AS action, price, volume,
    ma_5min, ma_15min, ma_1hr, volume_avg_1hr, price_stddev_1hr, volatility, data_quality_score
FROM rebuilt
QUALIFY bool_or(is_new) OVER (PARTITION BY symbol ORDER BY timestamp ROWS 59 PRECEDING)
