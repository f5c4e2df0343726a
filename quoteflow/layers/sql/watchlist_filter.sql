-- uses: bronze
SELECT * FROM bronze WHERE symbol IN (SELECT symbol FROM watchlists)
