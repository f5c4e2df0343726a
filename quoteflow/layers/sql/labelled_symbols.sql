-- Each symbol's newest Silver row with everything that Gold derives from it.
-- uses: silver
SELECT symbol, price, change_percent, volume, ma_1hr, volatility, timestamp,
    CASE WHEN change_percent > 2 THEN 'Strong Gainer' WHEN change_percent > 0 THEN 'Gainer'
         WHEN change_percent < -2 THEN 'Strong Loser' WHEN change_percent < 0 THEN 'Loser'
         ELSE 'Neutral' END AS movement_type,
    round(volatility, 2) AS volatility_pct,
    CASE WHEN change_percent > 3 THEN 'SPIKE' WHEN change_percent < -3 THEN 'DROP'
         WHEN volatility > 5 THEN 'HIGH_VOLATILITY' END AS alert_type,
    CASE WHEN alert_type IS NOT NULL THEN TIMESTAMP '2024-03-11 22:00:00' END AS alert_timestamp,
    count(*) OVER (PARTITION BY symbol) AS silver_rows
FROM silver
QUALIFY timestamp = max(timestamp) OVER (PARTITION BY symbol)
