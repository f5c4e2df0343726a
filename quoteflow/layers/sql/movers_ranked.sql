-- uses: top_movers
SELECT row_number() OVER (ORDER BY change_percent DESC NULLS LAST, symbol) AS position, * FROM top_movers
