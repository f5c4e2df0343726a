-- uses: usable_quotes
WITH days AS (
    SELECT symbol, quote_date, list(price ORDER BY timestamp DESC)[:5] AS last_prices,
        list_sort(list(price / (1 + change_percent / 100))
            FILTER (isfinite(change_percent) AND change_percent > -100)) AS bases
    FROM usable_quotes GROUP BY symbol, quote_date),
middles AS (
    SELECT symbol, quote_date, len(bases) AS witnesses, bases[(len(bases) + 1) // 2] AS low,
        bases[len(bases) // 2 + 1] AS high, lag(last_prices) OVER by_day AS prices,
        lag(bases[(len(bases) + 1) // 2]) OVER by_day AS close_before
    FROM days WINDOW by_day AS (PARTITION BY symbol ORDER BY quote_date)),
implied AS (
    SELECT *, greatest(low, least(high, prices[1])) AS implied_close,
        list_median(prices || [close_before, implied_close]) AS usual
    FROM middles WHERE witnesses > 0 AND prices IS NOT NULL),
closes AS (
    SELECT *,
        [price FOR price IN prices
            IF abs(ln(price / usual)) < ln(1.5) OR abs(price / implied_close - 1) <= 0.05][1] AS stored_close
    FROM implied),
seen AS (SELECT *, greatest(stored_close / implied_close, implied_close / stored_close) AS factor FROM closes),
fractions AS (
    SELECT *,
        [round(factor / step.size) * step.size
            FOR step IN [{'size': 5::DOUBLE, 'slack': 0.03}, {'size': 1, 'slack': 0.05}, {'size': 1 / 2, 'slack': 0.04},
                {'size': 1 / 3, 'slack': 0.015}, {'size': 1 / 4, 'slack': 0.015}]
            IF abs(round(factor / step.size) * step.size / factor - 1) <= step.slack][1] AS shares
    FROM seen),
ratios AS (SELECT *, if(stored_close > implied_close, shares, 1 / shares) AS ratio FROM fractions)
SELECT symbol, quote_date, stored_close, implied_close, ratio
FROM ratios
WINDOW by_day AS (PARTITION BY symbol ORDER BY quote_date)
QUALIFY ratio <> 1
    AND (witnesses > 1 OR coalesce(abs(ratio * lead(ratio) OVER by_day - 1) > 0.05, false))
    AND NOT coalesce(lag(witnesses) OVER by_day = 1 AND abs(ratio * lag(ratio) OVER by_day - 1) <= 0.05, false)
