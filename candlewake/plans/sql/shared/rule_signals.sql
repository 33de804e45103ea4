-- Signals of `ruled`, whose rows have series_key, a position n, c, short_win, long_win and is_partial.
SELECT *, CASE WHEN goes_up THEN 'Buy' WHEN goes_down THEN 'Sell' ELSE 'Hold' END AS direction,
    coalesce(goes_up, false) AS buy_signal, coalesce(goes_down, false) AS sell_signal
FROM (
    SELECT *, side > 0 AND lag(side) OVER w <= 0 AS goes_up, side < 0 AND lag(side) OVER w >= 0 AS goes_down
    FROM (
        SELECT *,
            if(is_partial OR count_s = short_win, sum_s / (count_s * 1e8), NULL) AS sma_s,
            if(is_partial OR count_l = long_win, sum_l / (count_l * 1e8), NULL) AS sma_l,
            if(sma_s + sma_l IS NULL, NULL, sign(sum_s * count_l - sum_l * count_s)) AS side
        FROM (
            SELECT *, sum(ticks) OVER s AS sum_s, count(ticks) OVER s AS count_s,
                sum(ticks) OVER l AS sum_l, count(ticks) OVER l AS count_l
            FROM (SELECT *, if(isfinite(c), c, NULL) AS close, round(close * 1e8)::HUGEINT AS ticks FROM ruled)
            WINDOW s AS (PARTITION BY series_key ORDER BY n ROWS short_win - 1 PRECEDING),
                l AS (PARTITION BY series_key ORDER BY n ROWS long_win - 1 PRECEDING)
        )
    )
    WINDOW w AS (PARTITION BY series_key ORDER BY n)
)
