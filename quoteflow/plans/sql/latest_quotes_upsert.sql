-- uses: dedup_quotes, typed_quote_batch
WITH offers AS (
    SELECT symbol, price, volume, timestamp, change_percent, false AS is_new FROM dedup_quotes
    UNION ALL
    SELECT *, true FROM typed_quote_batch WHERE (price > 0 OR isnan(price)) AND volume >= 0)
SELECT * EXCLUDE (is_new),
    CASE WHEN bool_and(is_new) OVER (PARTITION BY symbol) THEN 'inserted'
         WHEN is_new THEN 'updated' ELSE 'kept' END AS action
FROM offers
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY timestamp DESC, is_new, price, volume, change_percent NULLS LAST) = 1
