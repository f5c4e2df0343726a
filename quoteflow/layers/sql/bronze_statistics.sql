-- uses: bronze
SELECT count(*) AS total_records, count(DISTINCT symbol) AS symbols_tracked,
    min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM bronze
