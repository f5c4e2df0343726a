-- uses: bronze_statistics
SELECT first_ts, last_ts FROM bronze_statistics
