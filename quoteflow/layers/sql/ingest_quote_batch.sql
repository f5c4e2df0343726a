-- uses: parse_quote_payloads
SELECT * FROM parse_quote_payloads WHERE symbol IN (SELECT symbol FROM watchlists)
