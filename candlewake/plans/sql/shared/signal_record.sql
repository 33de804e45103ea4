symbol, ts, close, sma_s, sma_l, buy_signal, sell_signal, direction
