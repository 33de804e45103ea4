SELECT symbol, ts, o, h, l, c, v FROM ($csv_by_position) WHERE ts IS NOT NULL
