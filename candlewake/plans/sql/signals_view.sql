WITH series AS (
    SELECT *, symbol AS series_key, row_number() OVER (PARTITION BY symbol ORDER BY ts, file_path, line_no) AS n
    FROM ($csv_by_position)
    WHERE ts IS NOT NULL
)
SELECT symbol, ts, o, h, l, c, v, sma_s, sma_l, goes_up AS buy_signal, goes_down AS sell_signal FROM ($partial_signals)
