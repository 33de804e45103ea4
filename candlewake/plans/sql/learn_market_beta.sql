SELECT symbol, count(*) AS cases, regr_intercept(log_return, market) AS alpha, regr_slope(log_return, market) AS beta,
    if(count(DISTINCT log_return) > 1, regr_r2(log_return, market), NULL) AS r2
FROM (
    SELECT *, median(log_return) OVER (PARTITION BY bar_date) AS market
    FROM ($daily_series)
    WHERE abs(log_return) <= 0.5
)
GROUP BY symbol
HAVING count(*) >= 60 AND count(DISTINCT market) > 1
