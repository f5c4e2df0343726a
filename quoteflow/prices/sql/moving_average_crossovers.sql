-- uses: labelled_quotes
WITH apart AS (
    SELECT symbol, timestamp, if(ma_5min > ma_15min, 'up', 'down') AS direction, price, ma_5min, ma_15min
    FROM labelled_quotes WHERE abs(ma_5min - ma_15min) > 1e-9 * ma_15min)
SELECT * FROM apart QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY timestamp)
