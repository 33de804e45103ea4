WITH ruled AS (
    SELECT * REPLACE ((symbol, pair) AS series_key), false AS is_partial,
        [5, 10, 20, 20][pair] AS short_win, [20, 50, 50, 100][pair] AS long_win
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS pair FROM ($daily_series))
),
quarters AS (
    SELECT symbol, pair, short_win, long_win, date_trunc('quarter', bar_date)::DATE AS quarter_start,
        count(*) AS days, product(if(was_above, c / prev_close, 1)) AS growth
    FROM (SELECT *, lag(side) OVER (PARTITION BY series_key ORDER BY n) > 0 AS was_above FROM ($rule_signals))
    GROUP BY ALL
),
trained AS (
    SELECT q.symbol, q.pair, q.quarter_start, q.short_win, q.long_win,
        product(t.growth) AS train_growth, q.growth AS test_growth
    FROM quarters q JOIN quarters t ON q.symbol = t.symbol AND q.pair = t.pair
    WHERE t.quarter_start < q.quarter_start AND t.quarter_start >= q.quarter_start - INTERVAL 1 YEAR
    GROUP BY ALL
    HAVING sum(t.days) >= 150
)
SELECT * EXCLUDE (pair), max(test_growth) FILTER (pair = 3) OVER (PARTITION BY symbol, quarter_start) AS default_growth
FROM trained
QUALIFY row_number() OVER (
    PARTITION BY symbol, quarter_start ORDER BY printf('%.8e', train_growth)::DOUBLE DESC, pair
) = 1
