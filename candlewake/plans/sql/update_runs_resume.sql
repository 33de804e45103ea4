WITH runs AS (
    SELECT batch_id, symbol, bool_or(reason IS NOT NULL) AS failed
    FROM ($checked_payloads) SEMI JOIN watchlist USING (symbol)
    GROUP BY ALL
),
applied AS (SELECT * FROM ($candles) JOIN runs USING (batch_id, symbol) WHERE NOT failed),
sent AS (
    SELECT r.batch_id, r.symbol, ts FROM runs r JOIN applied a ON a.symbol = r.symbol AND a.batch_id <= r.batch_id
),
rewritten AS (
    SELECT batch_id, symbol, count(*) AS times
    FROM (
        SELECT * FROM sent
        UNION
        SELECT batch_id, symbol, ts FROM (SELECT DISTINCT batch_id, symbol FROM sent) JOIN bars USING (symbol)
    )
    GROUP BY ALL
),
sizes AS (
    SELECT *, coalesce(stored_rows, 0) AS at_start, coalesce(times, at_start) AS size
    FROM runs
    LEFT JOIN rewritten USING (batch_id, symbol)
    LEFT JOIN (SELECT symbol, count(*) AS stored_rows FROM bars GROUP BY symbol) USING (symbol)
)
SELECT batch_id, symbol, failed,
    if(failed, NULL, size - lag(size, 1, at_start) OVER (PARTITION BY symbol ORDER BY batch_id)) AS added,
    if(failed, NULL, size) AS kept
FROM sizes
