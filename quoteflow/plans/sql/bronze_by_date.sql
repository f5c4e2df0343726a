-- The figures that a compaction must leave as they are.
-- uses: bronze
SELECT ingestion_date, count(*) AS row_count, count(DISTINCT symbol) AS symbols,
    count(*) - count(change_percent) AS null_changes, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM bronze
GROUP BY ingestion_date
