-- uses: current_quotes
SELECT symbol, printf('$%.2f', price) AS price_text, printf('%.2f%%', change_percent) AS change_text,
    symbol || ': ' || price_text || ' (' || change_text || ')' AS line
FROM current_quotes
