WITH store AS ($stored), incoming AS ($accepted_candles)
$merged_store
