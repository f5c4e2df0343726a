-- The fetched batches with plain UTC times.
SELECT * REPLACE (make_timestamp(epoch_us(timestamp)) AS timestamp) FROM quote_batches
