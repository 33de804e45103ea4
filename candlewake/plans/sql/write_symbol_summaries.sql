SELECT symbol, count(seq) AS bar_count, min(ts) AS first_ts, max(ts) AS last_ts,
    last(c ORDER BY ts, seq) FILTER (ts IS NOT NULL AND isfinite(c)) AS last_close
FROM ($tracked) LEFT JOIN bars USING (symbol)
GROUP BY symbol
