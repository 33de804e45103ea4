SELECT
    symbol, bar_date, c, symbol AS series_key, row_number() OVER days AS n,
    lag(c) OVER days AS prev_close, ln(c / lag(c) OVER days) AS log_return
FROM (
    SELECT symbol, ts::DATE AS bar_date, c FROM bars
    WHERE ts IS NOT NULL AND isfinite(c) AND c > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, ts::DATE ORDER BY ts DESC, seq DESC) = 1
)
WINDOW days AS (PARTITION BY symbol ORDER BY bar_date)
