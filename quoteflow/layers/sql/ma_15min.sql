-- uses: silver
SELECT symbol, timestamp, price, ma_15min FROM silver
