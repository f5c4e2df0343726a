-- uses: silver
SELECT symbol, timestamp, ma_1hr, price_stddev_1hr, volatility FROM silver
