-- uses: decoded_payloads
WITH objects AS (
    SELECT row_number() OVER () AS object_id, fetched_at::DATE AS fetch_date, quote,
        count(*) OVER (PARTITION BY fetched_at::DATE) AS of_day
    FROM decoded_payloads WHERE quote IS NOT NULL),
sightings AS (
    SELECT object_id, fetch_date, of_day, field.key AS field_name, arg_max(field.type, field.id) = 'NULL' AS is_null
    FROM objects, json_each(quote) AS field
    GROUP BY ALL)
SELECT fetch_date, field_name, count(*) AS payloads, count(*) FILTER (is_null) AS null_values,
    of_day - count(*) AS missing, field_name IN ('05. price', '06. volume', '10. change percent') AS is_used
FROM sightings
GROUP BY fetch_date, field_name, of_day
