WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY feed_symbol ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM ($valid_ticks)
)
SELECT feed_symbol, start_ts, max(ts) AS end_ts, count(*) AS trades
FROM (SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY feed_symbol ORDER BY ts) AS start_ts FROM marked)
GROUP BY ALL
