SELECT * EXCLUDE (fetched_at) FROM ($candles)
