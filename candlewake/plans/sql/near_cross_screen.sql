WITH series AS ($clean_series),
latest AS (
    SELECT *,
        sum(ticks) OVER (PARTITION BY symbol ORDER BY n ROWS 18 PRECEDING) AS staying_s,
        sum(ticks) OVER (PARTITION BY symbol ORDER BY n ROWS 48 PRECEDING) AS staying_l,
        abs(sum_s * 50 - sum_l * 20) / (sum_l * 20) AS gap
    FROM ($signals) SEMI JOIN watchlist USING (symbol)
    QUALIFY n = max(n) OVER (PARTITION BY symbol)
)
SELECT symbol, (row_number() OVER (ORDER BY gap, symbol))::INT AS place, ts, sma_s, sma_l, gap,
    if(side < 0, 'Buy', 'Sell') AS awaited, (staying_l * 20 - staying_s * 50) / 30e8 AS trigger_close
FROM latest
WHERE side <> 0
QUALIFY place <= 50
