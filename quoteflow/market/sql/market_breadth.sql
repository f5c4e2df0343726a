-- uses: labelled_quotes
WITH closes AS (
    SELECT symbol, date_trunc('hour', timestamp) AS hour_start, arg_max(movement_type, timestamp) AS movement
    FROM labelled_quotes GROUP BY ALL)
SELECT hour_start, count(*) AS symbols,
    count(*) FILTER (movement = 'Strong Gainer') AS strong_gainers, count(*) FILTER (movement = 'Gainer') AS gainers,
    count(*) FILTER (movement = 'Neutral') AS neutral,
    count(*) FILTER (movement = 'Loser') AS losers, count(*) FILTER (movement = 'Strong Loser') AS strong_losers
FROM closes
GROUP BY hour_start
