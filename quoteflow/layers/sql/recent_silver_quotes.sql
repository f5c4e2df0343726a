-- uses: silver
SELECT row_number() OVER (ORDER BY timestamp DESC, symbol)::INTEGER AS position, * FROM silver QUALIFY position <= 20
