-- uses: list_entries, hourly_returns
WITH pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_lists
    FROM list_entries AS a JOIN list_entries AS b ON a.watchlist_id = b.watchlist_id AND a.symbol < b.symbol
    GROUP BY ALL)
SELECT symbol_a, symbol_b, shared_lists, count(*) AS hours,
    CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
         THEN corr(a.log_return, b.log_return) END AS correlation
FROM pairs
JOIN hourly_returns AS a ON a.symbol = symbol_a
JOIN hourly_returns AS b ON b.symbol = symbol_b AND b.hour_start = a.hour_start
GROUP BY symbol_a, symbol_b, shared_lists
HAVING count(*) >= 20
