-- uses: usable_quotes
WITH closes AS (FROM usable_quotes QUALIFY timestamp = max(timestamp) OVER (PARTITION BY symbol, quote_date))
SELECT quote_date, if(change_percent > 0, 'gainer', 'loser') AS side,
    row_number() OVER (PARTITION BY quote_date, side ORDER BY abs(change_percent) DESC, symbol)::INTEGER AS position,
    symbol, price, change_percent
FROM closes
WHERE isfinite(change_percent) AND change_percent <> 0
QUALIFY position <= 10
