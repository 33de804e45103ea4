WITH series AS ($clean_series),
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY symbol, side ORDER BY n) AS run,
        max(n) OVER (PARTITION BY symbol) AS size
    FROM ($signals)
    WHERE side IS NOT NULL
)
SELECT symbol, min(ts) AS start_ts, max(ts) AS end_ts, ['down', 'level', 'up'][side + 2] AS trend,
    count(*) AS bar_count, arg_min(c, n) AS start_close, arg_max(c, n) AS end_close, bool_or(n = size) AS ongoing,
    side <> 0 AND bar_count <= 5 AND NOT ongoing AS whipsaw
FROM runs
GROUP BY symbol, side, run
