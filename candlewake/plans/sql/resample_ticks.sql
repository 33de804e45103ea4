SELECT resolution, feed_symbol, time_bucket(to_minutes(minutes), t.ts) AS ts, $tick_bar
FROM (SELECT *, unnest(['5', '60', 'D']) AS resolution, unnest([5, 60, 1440]) AS minutes FROM ($valid_ticks)) t
GROUP BY 1, 2, 3
