WITH series AS (SELECT * FROM ($timed_series) QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts))
SELECT $signal_record
FROM ($signals) SEMI JOIN watchlist USING (symbol)
QUALIFY n = max(n) OVER (PARTITION BY symbol)
