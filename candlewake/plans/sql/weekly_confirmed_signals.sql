WITH daily AS (WITH series AS ($daily_series) SELECT * FROM ($signals)),
weekly AS (
    WITH series AS (
        SELECT symbol AS series_key, date_trunc('week', bar_date)::DATE AS n, arg_max(c, bar_date) AS c
        FROM daily
        GROUP BY 1, 2
    )
    SELECT * FROM ($signals)
)
SELECT symbol, bar_date, d.direction, w.n AS week_start, w.sma_s AS weekly_sma_s, w.sma_l AS weekly_sma_l,
    if(d.direction = 'Buy', w.side > 0, w.side < 0) AS confirmed
FROM daily d ASOF LEFT JOIN weekly w ON symbol = w.series_key AND date_trunc('week', bar_date)::DATE > w.n
WHERE d.direction <> 'Hold'
