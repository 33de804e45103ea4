SELECT symbol, ts, if(seq IS NULL, 'late', 'revised') AS kind, if(isfinite(b.c), b.c, NULL) AS stored_close,
    f.c AS feed_close, payload_id
FROM ($newest_candles) f
JOIN (SELECT symbol, max(ts) AS mark FROM bars GROUP BY symbol) USING (symbol)
LEFT JOIN (SELECT * FROM bars QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts)) b USING (symbol, ts)
WHERE ts <= mark AND round(b.c, 8) IS DISTINCT FROM round(f.c, 8)
