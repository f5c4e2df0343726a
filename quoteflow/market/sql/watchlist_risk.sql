-- uses: hourly_returns, list_entries
WITH losses AS (
    SELECT watchlist_id, avg(100 * (1 - exp(log_return))) AS loss
    FROM list_entries JOIN hourly_returns USING (symbol) GROUP BY watchlist_id, hour_start),
tails AS (
    SELECT watchlist_id, count(*) AS hours, list(loss ORDER BY loss DESC)[:(count(*) + 19) // 20] AS tail
    FROM losses GROUP BY watchlist_id HAVING count(*) >= 20)
SELECT watchlist_id, hours, tail[-1] AS value_at_risk_pct, list_avg(tail) AS expected_shortfall_pct,
    tail[1] AS worst_loss_pct
FROM tails
