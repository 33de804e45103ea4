WITH series AS ($five_minute_series)
SELECT s.feed_symbol, s.ts, direction, c, t.ts AS fill_ts, price AS fill_price, price / c AS fill_ratio
FROM (SELECT * FROM ($signals) WHERE direction <> 'Hold') s
LEFT JOIN ($valid_ticks) t
    ON t.feed_symbol = s.feed_symbol AND t.ts >= s.ts + INTERVAL 5 MINUTE AND t.ts < s.ts + INTERVAL 65 MINUTE
QUALIFY row_number() OVER (PARTITION BY s.feed_symbol, s.ts ORDER BY t.ts, tick_id) = 1
