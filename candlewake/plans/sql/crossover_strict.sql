WITH series AS ($timed_series)
SELECT seq, symbol, ts, buy_signal, sell_signal FROM ($signals)
