-- The landed responses with plain UTC times.
SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at) FROM quote_payloads
