WITH series AS ($timed_series)
SELECT seq, symbol, ts, sma_s, sma_l FROM ($partial_signals)
