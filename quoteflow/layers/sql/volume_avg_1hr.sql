-- uses: silver
SELECT symbol, timestamp, volume, volume_avg_1hr FROM silver
