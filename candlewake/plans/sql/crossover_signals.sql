WITH series AS ($timed_series)
SELECT seq, symbol, ts, o, h, l, c, v, sma_s, sma_l, buy_signal, sell_signal, direction FROM ($signals)
