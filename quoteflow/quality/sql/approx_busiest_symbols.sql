-- uses: bronze
SELECT row_number() OVER (ORDER BY count(*) DESC, symbol)::INTEGER AS position, symbol, count(*) AS estimated_rows
FROM bronze
GROUP BY symbol
QUALIFY position <= 10
