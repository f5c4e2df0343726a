-- uses: hourly_returns
WITH paired AS (SELECT *, median(log_return) OVER (PARTITION BY hour_start) AS market FROM hourly_returns)
SELECT symbol, count(*) AS hours,
    CASE WHEN min(market) < max(market) THEN regr_slope(log_return, market) END AS beta,
    CASE WHEN min(market) < max(market) AND min(log_return) < max(log_return)
         THEN pow(corr(log_return, market), 2) END AS r_squared
FROM paired
GROUP BY symbol
HAVING count(*) >= 20
