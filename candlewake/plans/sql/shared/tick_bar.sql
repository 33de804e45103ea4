first(price ORDER BY t.ts, tick_id) AS o, max(price) AS h, min(price) AS l, last(price ORDER BY t.ts, tick_id) AS c,
coalesce(sum(qty) FILTER (isfinite(qty)), 0) AS v, count(*) AS trades
