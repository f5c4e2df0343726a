-- uses: silver
SELECT count(*) AS total_records, count(DISTINCT symbol) AS symbols_tracked, avg(volatility) AS avg_volatility,
    avg(volatility) FILTER (NOT isnan(volatility)) AS avg_finite_volatility,
    avg(data_quality_score) AS avg_quality_score
FROM silver
