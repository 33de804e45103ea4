SELECT symbol, ts, o, h, l, c, v FROM ($backfilled_bars)
