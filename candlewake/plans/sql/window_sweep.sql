WITH ruled AS (
    SELECT * REPLACE ((symbol, short_win, long_win) AS series_key), false AS is_partial
    FROM (
        SELECT *, unnest([20, 50, 100, 200]) AS long_win
        FROM (SELECT *, unnest([5, 10, 20, 50]) AS short_win FROM ($daily_series))
    )
    WHERE short_win < long_win
),
signals AS ($rule_signals)
SELECT symbol, short_win, long_win, count(*) FILTER (buy_signal) AS buys, count(*) FILTER (sell_signal) AS sells,
    product(if(is_held, c / prev_close, 1)) AS growth
FROM ($positions)
GROUP BY symbol, short_win, long_win
