-- uses: usable_quotes
WITH days AS (SELECT symbol, quote_date, max(volume) AS day_volume FROM usable_quotes GROUP BY ALL)
SELECT *, avg(day_volume) OVER earlier AS usual_volume, day_volume / usual_volume AS volume_ratio
FROM days
WINDOW earlier AS (PARTITION BY symbol ORDER BY quote_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 5 AND usual_volume > 0 AND volume_ratio > 2
