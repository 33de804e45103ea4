SELECT symbol, last_ts,
    coalesce(floor(epoch(last_ts)) + 1, epoch(TIMESTAMP '2024-07-01'))::BIGINT AS from_epoch,
    epoch(TIMESTAMP '2025-07-01')::BIGINT AS to_epoch
FROM ($tracked) LEFT JOIN (SELECT symbol, max(ts) AS last_ts FROM bars GROUP BY symbol) USING (symbol)
