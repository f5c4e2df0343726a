-- uses: usable_quotes
WITH spacings AS (
    SELECT symbol, lag(timestamp) OVER (PARTITION BY symbol, quote_date ORDER BY timestamp) AS gap_start,
        timestamp AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS gap_us
    FROM usable_quotes
    QUALIFY gap_start IS NOT NULL),
paces AS (
    SELECT symbol, list_sort(list(gap_us))[(count(*) + 1) // 2] AS usual_us FROM spacings GROUP BY symbol)
SELECT * FROM spacings JOIN paces USING (symbol) WHERE gap_us > 300000000 AND gap_us > 3 * usual_us
