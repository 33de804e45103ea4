WITH store AS ($stored), incoming AS ($accepted_candles)
SELECT symbol, error IS NOT NULL AS failed,
    if(failed, NULL, coalesce(rows_after, 0) - coalesce(rows_before, 0)) AS added,
    if(failed, NULL, coalesce(rows_after, 0)) AS kept,
    error
FROM ($tracked)
LEFT JOIN ($failed_symbols) USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS rows_before FROM bars GROUP BY symbol) USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS rows_after FROM ($merged_store) GROUP BY symbol) USING (symbol)
