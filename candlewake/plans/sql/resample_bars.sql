SELECT resolution, symbol, date_trunc(unit, b.ts)::TIMESTAMP AS ts,
    first(o ORDER BY n) FILTER (isfinite(o)) AS o, max(h) FILTER (isfinite(h)) AS h, min(l) FILTER (isfinite(l)) AS l,
    last(c ORDER BY n) AS c, sum(v) FILTER (isfinite(v)) AS v, count(*) AS bar_count
FROM (SELECT *, unnest(['D', 'W', 'M']) AS resolution, unnest(['day', 'week', 'month']) AS unit FROM ($clean_series)) b
GROUP BY 1, 2, 3
