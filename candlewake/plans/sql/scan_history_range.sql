SELECT request, seq, symbol, ts, o, h, l, c, v
FROM ($exported_bars)
JOIN (
    VALUES ('range', DATE '2024-09-01', DATE '2025-03-01'), ('period', DATE '2023-06-01', DATE '2025-06-01')
) requests(request, since, before) ON ts >= since AND ts < before
