-- uses: decoded_payloads
SELECT symbol, fetched_at, reason FROM decoded_payloads WHERE reason IS NOT NULL
