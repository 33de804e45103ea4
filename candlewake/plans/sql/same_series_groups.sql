WITH RECURSIVE telling AS (SELECT * FROM bars WHERE isfinite(o + h + l + c + v) AND h > l),
links AS (
    SELECT a.symbol, b.symbol AS other
    FROM telling a JOIN telling b USING (ts, o, h, l, c, v)
    WHERE a.symbol <> b.symbol
    GROUP BY ALL
    HAVING count(DISTINCT ts) >= 10
),
reachable(symbol, other) AS (
    SELECT symbol, symbol FROM links
    UNION
    SELECT r.symbol, links.other FROM reachable r JOIN links ON links.symbol = r.other
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reachable GROUP BY symbol
