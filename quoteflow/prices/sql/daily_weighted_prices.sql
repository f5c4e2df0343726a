-- uses: usable_quotes
WITH weighted AS (
    SELECT *,
        greatest(volume - coalesce(max(volume) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0)
            AS amount,
        epoch_us(lead(timestamp) OVER series) - epoch_us(timestamp) AS stood
    FROM usable_quotes
    WINDOW series AS (PARTITION BY symbol, quote_date ORDER BY timestamp))
SELECT symbol, quote_date, sum(amount)::BIGINT AS traded,
    sum(price * amount) / nullif(sum(amount), 0) AS vwap, sum(price * stood) / sum(stood) AS twap
FROM weighted
GROUP BY ALL
