-- uses: decoded_payloads
SELECT symbol, price, volume, fetched_at AS timestamp, change_percent FROM decoded_payloads WHERE reason IS NULL
