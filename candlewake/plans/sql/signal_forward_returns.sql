WITH series AS ($daily_series),
cases AS (
    SELECT direction, horizon, later.c / s.c AS ratio
    FROM (SELECT *, unnest([1, 5, 20, 60]) AS horizon FROM ($signals) WHERE n > 50) s
    JOIN series later ON later.symbol = s.symbol AND later.n = s.n + horizon
)
SELECT direction, horizon, count(*) AS cases, avg(ratio) AS mean_ratio, median(ratio) AS median_ratio,
    avg((ratio > 1)::INT) AS up_share
FROM cases
GROUP BY ALL
