WITH store AS ($stored), incoming AS ($newest_candles)
SELECT * FROM ($merged_store) SEMI JOIN incoming USING (symbol)
