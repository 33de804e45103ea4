WITH series AS (
    SELECT *, symbol AS series_key, seq AS n FROM bars
    WHERE ts IS NOT NULL AND isfinite(c)
    WINDOW earlier AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(ts > max(ts) OVER earlier, true)
)
SELECT symbol, ts, seq, c, sma_s, sma_l, buy_signal, sell_signal, direction FROM ($signals)
