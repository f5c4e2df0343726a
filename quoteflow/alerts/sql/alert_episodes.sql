-- uses: labelled_quotes
WITH numbered AS (
    SELECT *, nth - row_number() OVER (PARTITION BY symbol, alert_type ORDER BY timestamp) AS run,
        lead(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) AS next_ts
    FROM labelled_quotes)
SELECT symbol, min(timestamp) AS started_at, last(next_ts ORDER BY timestamp) AS ended_at, alert_type,
    arg_min(price, timestamp) AS start_price, count(*) AS quotes
FROM numbered
WHERE alert_type IS NOT NULL
GROUP BY symbol, alert_type, run
