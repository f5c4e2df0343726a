-- Every response with its quote object, its three values and, if it is no quote, the reason.
-- uses: payloads
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM payloads),
objects AS (
    SELECT *, CASE WHEN json_type(document -> '$."Global Quote"') = 'OBJECT'
                   THEN document -> '$."Global Quote"' END AS quote
    FROM documents),
texts AS (
    SELECT *,
        if(json_exists(quote, '$."05. price"'), quote ->> '$."05. price"', '0') AS price_text,
        if(json_exists(quote, '$."06. volume"'), quote ->> '$."06. volume"', '0') AS volume_text,
        if(json_exists(quote, '$."10. change percent"'), quote ->> '$."10. change percent"', '0') AS change_text
    FROM objects),
numbers AS (
    SELECT *,
        try_cast(trim(price_text) AS DOUBLE) AS price,
        CASE WHEN regexp_full_match(volume_text, ' *[+-]?\d+ *') THEN try_cast(volume_text AS BIGINT) END AS volume,
        try_cast(trim(rtrim(change_text, '%')) AS DOUBLE) AS change_percent
    FROM texts)
SELECT symbol, fetched_at, quote, price, volume, change_percent,
    CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
         WHEN quote IS NULL THEN 'no_quote'
         WHEN price IS NULL OR volume IS NULL OR change_percent IS NULL THEN 'bad_field' END AS reason
FROM numbers
