SELECT *, symbol AS series_key, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n
FROM (
    SELECT * FROM bars
    WHERE ts IS NOT NULL AND isfinite(c) AND c > 0
    QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts)
)
