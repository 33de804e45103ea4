SELECT * FROM ($stored) SEMI JOIN watchlist USING (symbol)
