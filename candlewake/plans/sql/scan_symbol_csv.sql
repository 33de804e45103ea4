SELECT * FROM ($csv_by_header) SEMI JOIN watchlist USING (symbol)
WHERE symbol IN (SELECT symbol FROM ($csv_headers) WHERE list_contains(header, 'time'))
