WITH series AS ($timed_series)
SELECT seq, symbol, ts, goes_up AS buy_signal, goes_down AS sell_signal FROM ($partial_signals)
