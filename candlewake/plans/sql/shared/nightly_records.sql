-- What each of `runs` would append.
WITH series AS ($timed_series)
SELECT $signal_record, ingested_at
FROM ($signals) SEMI JOIN watchlist USING (symbol) JOIN runs ON ts < ingested_at
QUALIFY n = max(n) OVER (PARTITION BY symbol, ingested_at)
