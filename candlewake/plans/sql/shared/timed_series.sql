SELECT *, symbol AS series_key, row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS n
FROM ($stored)
WHERE ts IS NOT NULL
