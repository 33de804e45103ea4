SELECT symbol, ts, seq, o, h, l, c, v FROM ($stored) QUALIFY seq = min(seq) OVER (PARTITION BY symbol, ts)
