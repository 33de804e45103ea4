SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY n DESC))::INT AS recency, seq, ts, o, h, l, c, v
FROM ($timed_series) SEMI JOIN watchlist USING (symbol)
QUALIFY recency <= 400
