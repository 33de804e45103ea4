SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY line_no) AS row_no, $utc_time AS ts,
    x[list_position(header, 'o')] AS o, x[list_position(header, 'h')] AS h, x[list_position(header, 'l')] AS l,
    x[list_position(header, 'c')] AS c, x[list_position(header, 'v')] AS v
FROM (
    SELECT *, list_transform(cells, lambda cell: $number) AS x, cells[list_position(header, 'time')] AS cell
    FROM ($csv_lines) JOIN ($csv_headers) USING (symbol)
)
WHERE line_no > 1 AND trim(line) <> ''
