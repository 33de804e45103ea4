SELECT DISTINCT symbol FROM watchlist
