WITH series AS ($daily_series), signals AS ($signals),
curve AS (
    SELECT *, product(if(is_held, c / prev_close, 1)) OVER (PARTITION BY symbol ORDER BY n) AS equity FROM ($positions)
)
SELECT symbol, count(*) AS bar_count, count(*) FILTER (is_held) AS bars_held,
    count(*) FILTER (buy_signal AND NOT is_held) AS trades, arg_max(equity, n) AS growth,
    arg_max(c, n) / arg_min(c, n) AS hold_growth, min(equity / peak) AS worst_ratio
FROM (SELECT *, max(equity) OVER (PARTITION BY symbol ORDER BY n) AS peak FROM curve)
GROUP BY symbol
