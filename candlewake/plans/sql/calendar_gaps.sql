WITH pairs AS (
    SELECT symbol, day AS last_date, lead(day) OVER (PARTITION BY symbol ORDER BY day) AS next_date
    FROM (SELECT DISTINCT symbol, ts::DATE AS day FROM bars WHERE ts IS NOT NULL AND isfinite(c))
)
SELECT symbol, last_date, next_date, asset_class, count(*)::INT AS missing_days
FROM (SELECT *, unnest(range(last_date + 1, next_date, INTERVAL 1 DAY)) AS day FROM pairs)
JOIN ($feed_names) USING (symbol)
WHERE asset_class = 'crypto' OR isodow(day) <= 5
GROUP BY ALL
