-- uses: batches, quote_batch_validation
SELECT symbol, price, volume, timestamp, change_percent
FROM batches JOIN quote_batch_validation USING (batch_id)
WHERE accepted
