-- uses: usable_quotes, stock_splits
SELECT quote.symbol, timestamp, price, coalesce(product(ratio), 1) AS split_factor,
    price / split_factor AS adjusted_price
FROM usable_quotes AS quote
LEFT JOIN stock_splits AS split ON split.symbol = quote.symbol AND split.quote_date > quote.quote_date
GROUP BY quote.symbol, timestamp, price
