SELECT symbol, ts, o, h, l, c, v, false AS incoming FROM ($stored)
UNION ALL
SELECT symbol, ts, o, h, l, c, v, true FROM ($candles)
