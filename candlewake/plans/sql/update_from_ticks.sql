SELECT symbol, feed_symbol, ts, o, h, l, c, v
FROM (SELECT feed_symbol, t.ts::DATE::TIMESTAMP AS ts, $tick_bar FROM ($valid_ticks) t GROUP BY 1, 2)
JOIN ($feed_names) USING (feed_symbol)
JOIN ($fetch_ranges) USING (symbol)
WHERE ts < TIMESTAMP '2025-07-01' AND coalesce(ts > last_ts, ts >= TIMESTAMP '2024-07-01')
