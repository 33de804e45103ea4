SELECT symbol, count(row_no) AS data_lines, count(row_no) - count(ts) AS bad_time,
    count(ts) FILTER (c IS NULL) AS no_close,
    count(ts) FILTER (c IS NOT NULL) - count(DISTINCT ts) FILTER (c IS NOT NULL) AS superseded,
    count(DISTINCT ts) FILTER (c IS NOT NULL) AS loaded,
    min(ts) FILTER (c IS NOT NULL) AS first_ts,
    max(ts) FILTER (c IS NOT NULL) AS last_ts
FROM ($csv_headers) LEFT JOIN ($csv_by_header) USING (symbol)
GROUP BY symbol
