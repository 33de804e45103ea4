-- `store` after the bars of `incoming`, which has one per symbol and time, are merged into it.
SELECT symbol, ts, o, h, l, c, v FROM incoming
UNION ALL
SELECT symbol, ts, o, h, l, c, v FROM store ANTI JOIN incoming USING (symbol, ts)
QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts) OR symbol NOT IN (SELECT symbol FROM incoming)
