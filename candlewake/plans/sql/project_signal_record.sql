WITH series AS ($timed_series)
SELECT $signal_record, TIMESTAMP '2025-07-01' AS ingested_at
FROM ($signals)
QUALIFY n = max(n) OVER (PARTITION BY symbol)
