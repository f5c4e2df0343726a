-- uses: bronze, cleaning_quarantine, silver
WITH fates AS (
    SELECT ingestion_date, source, reason AS fate FROM cleaning_quarantine
    UNION ALL SELECT ingestion_date, source, data_quality_score::VARCHAR FROM silver)
SELECT ingestion_date, source, count(*) AS bronze_rows,
    count(*) FILTER (fate IN ('bad_price', 'bad_volume')) AS invalid_rows,
    count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
    count(*) FILTER (fate = '100') AS score_100,
    count(*) FILTER (fate = '80') AS score_80,
    count(*) FILTER (fate = '50') AS score_50
FROM fates
GROUP BY ALL
