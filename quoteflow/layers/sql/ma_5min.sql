-- uses: silver
SELECT symbol, timestamp, price, ma_5min FROM silver
