-- uses: usable_quotes
WITH moves AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol, quote_date ORDER BY timestamp)) AS step
    FROM usable_quotes)
SELECT symbol, quote_date, count(*) - 1 AS steps, 100 * sqrt(sum(step * step)) AS realized_pct FROM moves GROUP BY ALL
