WITH series AS ($clean_series), signals AS ($signals),
trades AS (
    SELECT e.symbol, e.n AS entry_n, e.ts AS entry_ts, e.c AS entry_close,
        x.n AS exit_n, x.ts AS exit_ts, x.c AS exit_close
    FROM (SELECT * FROM ($positions) WHERE buy_signal AND NOT is_held) e
    ASOF LEFT JOIN (SELECT * FROM signals WHERE sell_signal) x ON e.symbol = x.symbol AND e.n < x.n
)
SELECT symbol, entry_ts, entry_close, exit_ts, exit_close, count(*) - 1 AS bars_held,
    arg_max(c, n) / entry_close AS growth, min(c) / entry_close AS worst_ratio
FROM trades JOIN series USING (symbol)
WHERE n BETWEEN entry_n AND coalesce(exit_n, n)
GROUP BY symbol, entry_ts, entry_close, exit_ts, exit_close
