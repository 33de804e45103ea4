SELECT * EXCLUDE (adj_close) FROM ($exported_bars)
