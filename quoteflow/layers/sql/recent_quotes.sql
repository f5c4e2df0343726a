-- uses: recent_bronze_quotes
SELECT position, symbol, price, volume, timestamp, change_percent FROM recent_bronze_quotes
