-- uses: bronze, gold_as_of
WITH known_later AS (FROM bronze WHERE ingestion_timestamp <= TIMESTAMP '2024-03-06 18:00:00'),
later AS (WITH bronze AS (FROM known_later) FROM ({labelled_symbols}))
SELECT symbol, earlier.alert_type AS old_alert, later.alert_type AS new_alert,
    CASE WHEN old_alert IS NULL THEN 'raised' WHEN new_alert IS NULL THEN 'cleared' ELSE 'changed' END AS action
FROM gold_as_of AS earlier FULL JOIN later USING (symbol)
WHERE old_alert IS DISTINCT FROM new_alert
