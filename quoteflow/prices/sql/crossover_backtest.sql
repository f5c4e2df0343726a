-- uses: labelled_quotes
WITH strategies AS (
    SELECT symbol, timestamp, price, unnest([5, 5, 15]) AS fast_rows, unnest([15, 60, 60]) AS slow_rows,
        unnest([ma_5min, ma_5min, ma_15min]) > 1.000000001::DOUBLE * unnest([ma_15min, ma_1hr, ma_1hr]) AS holds
    FROM labelled_quotes),
steps AS (
    SELECT *, ln(lead(price) OVER series / price) AS step, lag(holds, 1, false) OVER series AS held_before
    FROM strategies WINDOW series AS (PARTITION BY symbol, fast_rows, slow_rows ORDER BY timestamp))
SELECT symbol, fast_rows, slow_rows,
    count(step) FILTER (holds AND NOT held_before) AS trades, count(step) FILTER (holds) AS held_steps,
    round(coalesce(sum(step) FILTER (holds), 0), 8) AS strategy_log_return,
    round(ln(arg_max(price, timestamp) / arg_min(price, timestamp)), 8) AS hold_log_return
FROM steps
GROUP BY ALL
