SELECT
    symbol,
    coalesce(a.feed_symbol, symbol) AS feed_symbol,
    if(contains(coalesce(a.feed_symbol, symbol), ':'), 'crypto', 'stock') AS asset_class
FROM (SELECT symbol FROM watchlist UNION SELECT symbol FROM bars UNION SELECT symbol FROM candle_payloads)
LEFT JOIN symbol_aliases a USING (symbol)
