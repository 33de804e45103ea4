SELECT *, feed_symbol AS series_key, row_number() OVER (PARTITION BY feed_symbol ORDER BY ts) AS n
FROM (SELECT feed_symbol, time_bucket(INTERVAL 5 MINUTE, t.ts) AS ts, $tick_bar FROM ($valid_ticks) t GROUP BY 1, 2)
