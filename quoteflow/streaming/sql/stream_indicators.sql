-- uses: silver
SELECT symbol, timestamp, price, volume,
    ma_5min, ma_15min, ma_1hr, volume_avg_1hr, price_stddev_1hr, volatility, data_quality_score
FROM silver
