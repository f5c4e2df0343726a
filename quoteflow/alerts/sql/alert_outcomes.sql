-- uses: alert_episodes, usable_quotes
SELECT alert.symbol, started_at AS timestamp, alert_type, start_price AS price,
    later.timestamp AS later_ts, later.price AS later_price, 100 * (later.price / start_price - 1) AS return_pct
FROM alert_episodes AS alert
ASOF LEFT JOIN usable_quotes AS later
    ON alert.symbol = later.symbol AND started_at + INTERVAL 1 HOUR <= later.timestamp
