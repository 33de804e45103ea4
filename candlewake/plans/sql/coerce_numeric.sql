SELECT seq, o, h, l, c, v FROM ($exported_bars)
