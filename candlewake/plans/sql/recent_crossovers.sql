WITH series AS ($clean_series)
SELECT symbol, ts, direction, c, sma_s, sma_l,
    lag(ts) OVER w AS prev_ts, lag(direction) OVER w AS prev_direction, n - lag(n) OVER w AS bars_since
FROM ($signals) SEMI JOIN watchlist USING (symbol)
WHERE direction <> 'Hold'
WINDOW w AS (PARTITION BY symbol ORDER BY n)
QUALIFY ts >= TIMESTAMP '2025-05-01' AND ts < TIMESTAMP '2025-06-01'
