SELECT * FROM ($downloaded_bars) SEMI JOIN watchlist USING (symbol)
WHERE is_latest AND c IS NOT NULL AND ts >= TIMESTAMP '2023-06-01' AND ts < TIMESTAMP '2025-06-01'
QUALIFY seq = min(seq) OVER (PARTITION BY symbol, ts)
