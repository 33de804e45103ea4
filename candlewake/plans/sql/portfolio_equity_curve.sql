WITH series AS ($daily_series), signals AS ($signals)
SELECT *, product(day_growth) OVER (ORDER BY bar_date) AS equity
FROM (
    SELECT bar_date, count(*) FILTER (is_held) AS held, coalesce(avg(c / prev_close) FILTER (is_held), 1) AS day_growth
    FROM ($positions) SEMI JOIN watchlist USING (symbol)
    GROUP BY bar_date
)
