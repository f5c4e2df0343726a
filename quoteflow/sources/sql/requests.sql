-- The dashboard requests with plain UTC times.
SELECT * REPLACE (make_timestamp(epoch_us(requested_at)) AS requested_at) FROM board_requests
