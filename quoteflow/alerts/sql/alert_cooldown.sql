-- uses: labelled_quotes
WITH RECURSIVE alerting AS (FROM labelled_quotes WHERE alert_type IS NOT NULL),
sent AS (
    SELECT symbol, min(timestamp) AS sent_at FROM alerting GROUP BY symbol
    UNION ALL
    SELECT symbol, min(timestamp) FROM sent JOIN alerting USING (symbol)
    WHERE timestamp >= sent_at + INTERVAL 1 HOUR GROUP BY symbol)
SELECT symbol, sent_at AS timestamp, arg_min(alert_type, alerting.timestamp) AS alert_type,
    arg_min(price, alerting.timestamp) AS price, count(*) - 1 AS suppressed
FROM sent JOIN alerting USING (symbol)
WHERE alerting.timestamp >= sent_at AND alerting.timestamp < sent_at + INTERVAL 1 HOUR
GROUP BY symbol, sent_at
