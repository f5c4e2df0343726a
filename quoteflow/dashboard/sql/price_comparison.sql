-- uses: latest_quotes
SELECT symbol, price, printf('$%.2f', price) AS label FROM latest_quotes
