WITH exported AS (
    SELECT symbol, ts::DATE AS bar_date, arg_min(c, seq) AS history_close
    FROM ($exported_bars)
    WHERE ts IS NOT NULL AND c > 0
    GROUP BY 1, 2
)
SELECT symbol, bar_date,
    CASE WHEN c IS NULL THEN 'history_only' WHEN history_close IS NULL THEN 'store_only' ELSE 'differs' END AS status,
    history_close, c AS stored_close
FROM exported FULL JOIN ($daily_series) USING (symbol, bar_date)
WHERE symbol IN (SELECT symbol FROM history_rows) AND round(history_close, 8) IS DISTINCT FROM round(c, 8)
