-- uses: silver
SELECT symbol, timestamp, volume, volatility, data_quality_score FROM silver
