-- uses: usable_quotes
WITH falls AS (
    SELECT symbol, timestamp AS trough_ts, price AS trough_price,
        max(price) OVER (PARTITION BY symbol ORDER BY timestamp) AS peak_price,
        100 * (1 - price / peak_price) AS drawdown_pct
    FROM usable_quotes),
worst AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown_pct DESC, trough_ts) = 1)
SELECT symbol, drawdown_pct, min(timestamp) FILTER (price = peak_price) AS peak_ts, peak_price, trough_ts, trough_price,
    min(timestamp) FILTER (timestamp > trough_ts AND price >= peak_price) AS recovered_ts
FROM worst JOIN usable_quotes USING (symbol)
GROUP BY ALL
