WITH series AS ($clean_series),
crossings AS (
    SELECT *, list_filter(
        generate_series(ts::DATE + 1, ts::DATE + 7, INTERVAL 1 DAY), lambda day: isodow(day) BETWEEN 2 AND 6
    )[1] AS next_run
    FROM ($signals) SEMI JOIN watchlist USING (symbol)
    WHERE direction <> 'Hold'
)
SELECT x.symbol, x.ts, direction, next_run, s.ts AS published_ts
FROM crossings x ASOF JOIN series s ON x.symbol = s.symbol AND next_run > s.ts
WHERE x.ts <> s.ts
