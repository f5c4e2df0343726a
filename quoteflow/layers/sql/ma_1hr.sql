-- uses: silver
SELECT symbol, timestamp, price, ma_1hr FROM silver
