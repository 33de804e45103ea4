WITH series AS ($five_minute_series)
SELECT feed_symbol, ts, c, sma_s, sma_l, direction FROM ($signals)
