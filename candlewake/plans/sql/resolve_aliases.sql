SELECT symbol, feed_symbol FROM ($feed_names) SEMI JOIN watchlist USING (symbol)
