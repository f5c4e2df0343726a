-- uses: bronze, valid_quotes, dedup_quotes
SELECT 'bronze' AS stage, count(*) AS row_count FROM bronze
UNION ALL SELECT 'valid', count(*) FROM valid_quotes
UNION ALL SELECT 'silver', count(*) FROM dedup_quotes
UNION ALL SELECT 'gold', count(DISTINCT symbol) FROM dedup_quotes
