-- Each symbol's newest decoded response.
-- uses: parse_quote_payloads
SELECT * FROM parse_quote_payloads
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, price, volume, change_percent) = 1
