-- uses: bronze
SELECT * FROM bronze
