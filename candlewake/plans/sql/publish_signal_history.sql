WITH series AS ($timed_series)
SELECT $signal_record, if(ts < TIMESTAMP '2025-05-25', TIMESTAMP '2025-06-01', TIMESTAMP '2025-06-02') AS ingested_at
FROM ($signals) SEMI JOIN watchlist USING (symbol)
WHERE ts >= TIMESTAMP '2025-05-01' AND ts < TIMESTAMP '2025-06-01'
QUALIFY n = max(n) OVER (PARTITION BY symbol, ts)
