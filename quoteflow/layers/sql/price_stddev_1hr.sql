-- uses: silver
SELECT symbol, timestamp, price, price_stddev_1hr FROM silver
