-- uses: usable_rows, watchlist_correlations
WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS here, unnest([symbol_b, symbol_a]) AS there
    FROM watchlist_correlations WHERE correlation > 0.6),
reached AS (
    SELECT symbol, symbol AS member FROM usable_rows
    UNION
    SELECT symbol, there FROM reached JOIN links ON member = here)
SELECT symbol, min(member) AS group_symbol, count(DISTINCT member) AS group_size FROM reached GROUP BY symbol
