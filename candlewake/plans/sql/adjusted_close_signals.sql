WITH days AS (
    SELECT symbol, ts::DATE AS n, c AS raw_close, adj_close FROM ($exported_bars)
    WHERE ts IS NOT NULL AND c > 0 AND adj_close > 0
    QUALIFY seq = min(seq) OVER (PARTITION BY symbol, ts::DATE)
),
series AS (
    SELECT *, (symbol, adjusted) AS series_key, if(adjusted, adj_close, raw_close) AS c
    FROM (SELECT *, unnest([false, true]) AS adjusted FROM days)
)
SELECT symbol, n AS bar_date, raw_close AS c, adj_close,
    max(direction) FILTER (NOT adjusted) AS raw_direction, max(direction) FILTER (adjusted) AS adjusted_direction
FROM ($signals)
GROUP BY symbol, n, raw_close, adj_close
HAVING bool_or(direction <> 'Hold')
