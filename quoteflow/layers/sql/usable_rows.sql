-- Valid Bronze rows with a finite price, copies included.
-- uses: valid_quotes
SELECT *, timestamp::DATE AS quote_date FROM valid_quotes WHERE isfinite(price)
