SELECT symbol, ts, o, h, l, c, v, seq, count(*) OVER (PARTITION BY symbol, ts) AS versions
FROM ($stored)
WHERE ts IS NOT NULL AND isfinite(c)
QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts)
