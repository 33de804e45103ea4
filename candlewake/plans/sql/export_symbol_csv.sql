SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY b.ts NULLS LAST, seq) AS row_no,
    date_trunc('second', b.ts) AS ts, o, h, l, c, v
FROM ($stored) b
