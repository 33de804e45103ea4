WITH series AS ($daily_series),
calendar AS (
    SELECT symbol, unnest(generate_series(min(bar_date), max(bar_date), INTERVAL 1 DAY))::DATE AS day
    FROM series
    GROUP BY symbol
)
SELECT s.symbol, day AS bar_date, c, s.bar_date AS source_date, s.bar_date < day AS filled
FROM calendar ASOF JOIN series s ON s.symbol = calendar.symbol AND day >= s.bar_date
