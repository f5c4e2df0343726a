-- uses: labelled_quotes
WITH numbered AS (
    SELECT *, nth - row_number() OVER (PARTITION BY symbol, movement_type ORDER BY timestamp) AS run
    FROM labelled_quotes)
SELECT symbol, min(timestamp) AS valid_from,
    lead(min(timestamp)) OVER (PARTITION BY symbol ORDER BY min(timestamp)) AS valid_to,
    movement_type, count(*) AS quotes, valid_to IS NULL AS is_current
FROM numbered
GROUP BY symbol, movement_type, run
