-- uses: bronze_as_of
WITH bronze AS (FROM bronze_as_of)
SELECT * EXCLUDE (volatility_pct, alert_timestamp, silver_rows) FROM ({labelled_symbols})
