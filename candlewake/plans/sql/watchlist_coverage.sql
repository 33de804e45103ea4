SELECT symbol,
    CASE
        WHEN symbol NOT IN ($tracked) THEN 'untracked'
        WHEN count(n) = 0 THEN 'no_data'
        WHEN max(ts) < TIMESTAMP '2025-05-25' THEN 'stale'
        WHEN count(n) < 51 THEN 'too_short'
        WHEN max(n) FILTER (isfinite(c) IS NOT TRUE) > count(n) - 51 THEN 'blanked'
        ELSE 'ready'
    END AS status,
    count(n) AS bar_count, max(ts) AS last_ts
FROM (SELECT symbol FROM watchlist UNION SELECT symbol FROM bars)
LEFT JOIN (SELECT * FROM ($timed_series) WHERE ts < TIMESTAMP '2025-06-01') USING (symbol)
GROUP BY symbol
