WITH statuses AS (
    SELECT symbol, if(symbol IN ($tracked), coalesce(status, 'no_data'), 'untracked') AS status
    FROM (SELECT symbol FROM watchlist UNION SELECT symbol FROM bars)
    LEFT JOIN (SELECT * FROM ($downloads) WHERE is_latest) USING (symbol)
),
afterwards AS (
    SELECT symbol, ts FROM ($backfilled_bars)
    UNION ALL
    SELECT symbol, ts FROM bars JOIN statuses USING (symbol) WHERE status <> 'written'
)
SELECT s.symbol, status, (SELECT count(*) FROM bars WHERE symbol = s.symbol) AS rows_before,
    count(a.symbol) AS rows_after, min(ts) AS first_ts, max(ts) AS last_ts
FROM statuses s LEFT JOIN afterwards a ON a.symbol = s.symbol
GROUP BY s.symbol, status
