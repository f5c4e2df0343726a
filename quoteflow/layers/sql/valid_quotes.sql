-- uses: bronze
SELECT * FROM bronze WHERE (price > 0 OR isnan(price)) AND volume >= 0
