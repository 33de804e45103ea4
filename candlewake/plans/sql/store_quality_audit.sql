WITH checked AS (
    SELECT symbol, ts, if(isfinite(COLUMNS('^[ohlcv]$')), COLUMNS('^[ohlcv]$'), NULL) AS "\0",
        ts IS NOT NULL AND seq > min(seq) OVER (PARTITION BY symbol, ts) AS is_repeat,
        ts < max(ts) OVER (PARTITION BY symbol ORDER BY seq) AS is_late
    FROM bars
)
SELECT symbol, count(*) AS row_count, count(*) FILTER (ts IS NULL) AS no_time, count(*) FILTER (c IS NULL) AS no_close,
    count(*) FILTER (o + h + l + v IS NULL) AS no_other,
    count(*) FILTER (o <= 0 OR h <= 0 OR l <= 0 OR c <= 0) AS non_positive,
    count(*) FILTER (h < l OR o > h OR c > h OR o < l OR c < l) AS bad_range,
    count(*) FILTER (v < 0) AS negative_volume,
    count(*) FILTER (is_repeat) AS repeated, count(*) FILTER (is_late) AS late
FROM checked
GROUP BY symbol
