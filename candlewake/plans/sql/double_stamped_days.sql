WITH days AS (
    SELECT symbol, ts::DATE AS bar_date, count(*) AS bar_count, min(ts) AS first_ts, max(ts) AS last_ts,
        arg_min(c, n) AS first_close, arg_max(c, n) AS last_close
    FROM ($clean_series)
    GROUP BY 1, 2
)
SELECT *, round(first_close, 8) = round(last_close, 8) AS same_close
FROM days
ANTI JOIN (SELECT symbol FROM days GROUP BY 1 HAVING 2 * count(*) FILTER (bar_count >= 3) > count(*)) USING (symbol)
WHERE bar_count >= 2
