-- uses: batches, parse_quote_payloads
WITH quotes AS (
    SELECT symbol, timestamp, min(price) AS price FROM batches
    WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY ALL),
responses AS (
    SELECT symbol, timestamp AS response_ts, min(price) AS response_price FROM parse_quote_payloads
    WHERE isfinite(price) AND price > 0 GROUP BY ALL)
SELECT quotes.*, response_ts, response_price, 100 * (price / response_price - 1) AS difference_pct,
    CASE WHEN response_ts IS NULL THEN 'unmatched' WHEN round(abs(difference_pct), 6) > 1 THEN 'differs'
         ELSE 'agrees' END AS status
FROM quotes
LEFT JOIN responses ON responses.symbol = quotes.symbol
    AND response_ts BETWEEN timestamp - INTERVAL 60 SECOND AND timestamp + INTERVAL 60 SECOND
QUALIFY row_number() OVER (
    PARTITION BY quotes.symbol, timestamp ORDER BY abs(epoch_us(response_ts) - epoch_us(timestamp)), response_ts) = 1
