SELECT feed_symbol, date_trunc('minute', t.ts) AS ts, $tick_bar
FROM ($valid_ticks) t
WHERE received_at <= t.ts + INTERVAL 10 MINUTE
GROUP BY 1, 2
