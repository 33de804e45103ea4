WITH series AS ($timed_series)
SELECT seq, symbol, ts, lag(sma_s) OVER by_time AS prev_sma_s, lag(sma_l) OVER by_time AS prev_sma_l
FROM ($signals)
WINDOW by_time AS (PARTITION BY symbol ORDER BY n)
