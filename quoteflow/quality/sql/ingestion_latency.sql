-- uses: bronze
WITH loads AS (
    SELECT ingestion_date, source, count(*) AS n,
        list_sort(list(epoch_us(ingestion_timestamp) - epoch_us(timestamp))) AS lags
    FROM bronze GROUP BY ALL)
SELECT ingestion_date, source, n AS row_count,
    lags[(50 * n + 99) // 100] AS p50_us, lags[(95 * n + 99) // 100] AS p95_us, lags[(99 * n + 99) // 100] AS p99_us,
    lags[n] AS max_us, len([lag FOR lag IN lags IF lag > 60000000]) AS over_interval
FROM loads
