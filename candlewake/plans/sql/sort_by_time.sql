SELECT seq, symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts NULLS LAST, seq) AS row_no FROM bars
