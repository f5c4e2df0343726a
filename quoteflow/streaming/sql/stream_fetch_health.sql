-- uses: decoded_payloads
SELECT time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, count(*) AS responses,
    count(*) FILTER (reason IS NULL) AS accepted, count(*) FILTER (reason = 'bad_json') AS bad_json,
    count(*) FILTER (reason = 'no_quote') AS no_quote, count(*) FILTER (reason = 'bad_field') AS bad_field
FROM decoded_payloads
GROUP BY ALL
