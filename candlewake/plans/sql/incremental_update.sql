WITH store AS ($stored),
incoming AS (
    SELECT * FROM ($accepted_candles) JOIN ($fetch_ranges) USING (symbol)
    WHERE epoch(ts) BETWEEN from_epoch AND to_epoch
)
$merged_store
