-- uses: usable_quotes
WITH closes AS (
    SELECT symbol, quote_date,
        lag(arg_max(price, timestamp)) OVER (PARTITION BY symbol ORDER BY quote_date) AS previous_close
    FROM usable_quotes GROUP BY symbol, quote_date)
SELECT symbol, timestamp, price, previous_close, change_percent, 100 * (price / previous_close - 1) AS implied_change
FROM usable_quotes JOIN closes USING (symbol, quote_date)
WHERE isfinite(change_percent) AND round(abs(change_percent - implied_change), 6) > 1
