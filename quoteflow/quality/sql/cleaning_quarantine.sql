-- uses: bronze, dedup_quotes
SELECT *, CASE WHEN NOT price > 0 THEN 'bad_price' WHEN volume < 0 THEN 'bad_volume' ELSE 'duplicate' END AS reason
FROM (FROM bronze EXCEPT ALL FROM dedup_quotes)
