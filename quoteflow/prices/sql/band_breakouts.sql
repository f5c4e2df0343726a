-- uses: labelled_quotes
SELECT symbol, timestamp, price, ma_1hr, price_stddev_1hr, (price - ma_1hr) / price_stddev_1hr AS z_score,
    if(z_score > 0, 'upper', 'lower') AS side
FROM labelled_quotes
WHERE nth >= 60 AND price_stddev_1hr > 0 AND abs(z_score) > 2
