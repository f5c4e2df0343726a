-- The cases of the alert early warning after its training period, with their outcomes.
-- uses: usable_quotes
WITH hours AS (
    SELECT symbol, date_trunc('hour', timestamp) AS hour_start, last(change_percent ORDER BY timestamp) AS last_change,
        count(*) FILTER (abs(change_percent) > 3) > 0 AS has_alert
    FROM usable_quotes GROUP BY ALL)
SELECT hours.symbol, hours.hour_start, later.has_alert AS alerted
FROM hours JOIN hours AS later ON later.symbol = hours.symbol AND later.hour_start = hours.hour_start + INTERVAL 1 HOUR
WHERE hours.last_change BETWEEN -3 AND 3 AND hours.hour_start >= TIMESTAMP '2024-03-06'
