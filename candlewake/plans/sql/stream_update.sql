WITH store AS ($stored), incoming AS (SELECT * FROM ($newest_candles) SEMI JOIN watchlist USING (symbol))
$merged_store
