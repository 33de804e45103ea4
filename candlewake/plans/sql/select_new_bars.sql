SELECT symbol, ts, o, h, l, c, v
FROM ($newest_candles) JOIN ($fetch_ranges) USING (symbol)
WHERE epoch(ts) BETWEEN from_epoch AND to_epoch
