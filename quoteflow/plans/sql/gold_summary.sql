-- uses: labelled_symbols
SELECT count(*) AS top_movers, count(volatility) AS volatility_leaders,
    count(*) FILTER (volatility_pct > 3) AS high_volatility, count(alert_type) AS active_alerts
FROM labelled_symbols
