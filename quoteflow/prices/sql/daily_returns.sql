-- uses: usable_quotes
WITH days AS (
    SELECT symbol, quote_date, arg_min(price, timestamp) AS open_price, arg_max(price, timestamp) AS close_price
    FROM usable_quotes GROUP BY ALL)
SELECT *,
    100 * (open_price / lag(close_price) OVER series - 1) AS gap_pct,
    100 * (close_price / lag(close_price) OVER series - 1) AS return_pct,
    100 * (close_price / lag(close_price, 5) OVER series - 1) AS return_5d_pct
FROM days
WINDOW series AS (PARTITION BY symbol ORDER BY quote_date)
