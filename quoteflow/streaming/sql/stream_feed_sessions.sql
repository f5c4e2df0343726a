-- uses: usable_quotes
WITH marked AS (
    SELECT symbol, timestamp,
        timestamp > lag(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) + INTERVAL 30 MINUTE AS after_pause
    FROM usable_quotes),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY symbol ORDER BY timestamp) AS pauses FROM marked)
SELECT symbol, min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) AS quotes
FROM numbered
GROUP BY symbol, pauses
