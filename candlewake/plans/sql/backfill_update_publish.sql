WITH store AS ($backfilled_bars),
incoming AS ($accepted_candles),
series AS (
    SELECT *, symbol AS series_key, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM ($merged_store)
)
SELECT $signal_record, TIMESTAMP '2025-07-01' AS ingested_at, n AS stored_bars
FROM ($signals)
QUALIFY n = max(n) OVER (PARTITION BY symbol)
