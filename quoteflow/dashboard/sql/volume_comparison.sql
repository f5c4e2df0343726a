-- uses: latest_quotes
SELECT symbol, volume, format('{:,}', volume) AS label FROM latest_quotes
