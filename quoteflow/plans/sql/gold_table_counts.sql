-- uses: gold_summary
SELECT 'top_movers' AS table_name, top_movers AS row_count FROM gold_summary
UNION ALL SELECT 'volatility', volatility_leaders FROM gold_summary
UNION ALL SELECT 'alerts', active_alerts FROM gold_summary
