-- `signals`, and whether a position was open when each row began.
SELECT *, coalesce(last_value(nullif(direction, 'Hold') IGNORE NULLS) OVER earlier = 'Buy', false) AS is_held
FROM signals
WINDOW earlier AS (PARTITION BY series_key ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
