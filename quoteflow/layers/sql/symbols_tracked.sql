-- uses: bronze_statistics
SELECT symbols_tracked FROM bronze_statistics
