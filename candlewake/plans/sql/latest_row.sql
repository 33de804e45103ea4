SELECT symbol, seq, ts, o, h, l, c, v FROM ($timed_series) QUALIFY n = max(n) OVER (PARTITION BY symbol)
