-- uses: silver_statistics
SELECT avg_volatility, avg_quality_score FROM silver_statistics
