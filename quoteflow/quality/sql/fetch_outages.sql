-- uses: decoded_payloads
WITH polls AS (
    SELECT symbol, fetched_at, bool_and(reason IS NOT NULL) AS failed FROM decoded_payloads GROUP BY ALL),
numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER series AS successes, lead(fetched_at) OVER series AS next_poll
    FROM polls WINDOW series AS (PARTITION BY symbol ORDER BY fetched_at))
SELECT symbol, min(fetched_at) AS first_failed, max(fetched_at) AS last_failed, count(*) AS failed_polls,
    last(next_poll ORDER BY fetched_at) AS recovered_at
FROM numbered
WHERE failed
GROUP BY symbol, successes
HAVING count(*) >= 3
