-- uses: batches
SELECT batch_id, count(*) AS row_count,
    count(*) FILTER (symbol IS NULL OR price IS NULL OR volume IS NULL OR timestamp IS NULL) AS bad_rows,
    concat_ws(',',
        CASE WHEN count(price) < count(*) THEN 'price' END,
        CASE WHEN count(symbol) < count(*) THEN 'symbol' END,
        CASE WHEN count(timestamp) < count(*) THEN 'timestamp' END,
        CASE WHEN count(volume) < count(*) THEN 'volume' END) AS missing_fields,
    bad_rows = 0 AS accepted
FROM batches
GROUP BY batch_id
