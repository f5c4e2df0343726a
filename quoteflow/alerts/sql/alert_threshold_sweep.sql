-- uses: labelled_quotes
WITH limits AS (
    SELECT *, unnest([3, 5, 10]) AS volatility_limit FROM (SELECT unnest([2, 3, 5, 10]) AS change_limit)),
alerting AS (
    SELECT change_limit, volatility_limit, symbol,
        nth - 1 IS DISTINCT FROM lag(nth) OVER (PARTITION BY change_limit, volatility_limit, symbol ORDER BY nth)
            AS is_raised
    FROM limits LEFT JOIN labelled_quotes ON abs(change_percent) > change_limit OR volatility > volatility_limit)
SELECT change_limit, volatility_limit, count(symbol) AS alerting_quotes, count(symbol) FILTER (is_raised) AS raised,
    count(DISTINCT symbol) AS symbols
FROM alerting
GROUP BY ALL
