-- uses: labelled_symbols
SELECT * EXCLUDE (silver_rows) FROM labelled_symbols
