SELECT * FROM ($newest_candles) SEMI JOIN watchlist USING (symbol) ANTI JOIN ($failed_symbols) USING (symbol)
