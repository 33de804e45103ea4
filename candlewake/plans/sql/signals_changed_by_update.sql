WITH store AS ($clean_series),
incoming AS (
    SELECT * FROM ($candles) WHERE c > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY payload_id DESC, pos DESC) = 1
),
earlier AS (WITH series AS (FROM store) SELECT * FROM ($signals)),
later AS (WITH series AS (SELECT *, symbol AS series_key, ts AS n FROM ($merged_store)) SELECT * FROM ($signals))
SELECT symbol, ts, a.sma_s AS old_sma_s, b.sma_s AS new_sma_s, a.sma_l AS old_sma_l, b.sma_l AS new_sma_l,
    a.direction AS old_direction, b.direction AS new_direction
FROM earlier a JOIN later b USING (symbol, ts)
WHERE a.sma_s IS DISTINCT FROM b.sma_s OR a.sma_l IS DISTINCT FROM b.sma_l OR a.direction <> b.direction
