WITH trades AS (
    SELECT symbol, ts::DATE AS day, last(price ORDER BY ts, tick_id) AS price
    FROM ($valid_ticks) JOIN ($feed_names) USING (feed_symbol) SEMI JOIN watchlist USING (symbol)
    GROUP BY 1, 2
),
series AS (
    SELECT symbol, day, (symbol, day) AS series_key, day AS n, price AS c FROM trades
    UNION ALL
    SELECT symbol, day, (symbol, day), bar_date, c FROM trades JOIN ($daily_series) USING (symbol) WHERE bar_date < day
)
SELECT symbol, day AS bar_date, c AS price, sma_s, sma_l, direction FROM ($signals) WHERE n = day
