-- uses: usable_quotes
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, quote_date ORDER BY timestamp)
        - row_number() OVER (PARTITION BY symbol, quote_date, price, volume ORDER BY timestamp) AS run
    FROM usable_quotes)
SELECT symbol, min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) AS quotes, price, volume
FROM numbered
GROUP BY symbol, quote_date, price, volume, run
HAVING count(*) >= 5
