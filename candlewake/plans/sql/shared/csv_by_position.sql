SELECT file_path, line_no, symbol, nullif(cell, '') AS time_text, $plain_time AS ts,
    x[2] AS o, x[3] AS h, x[4] AS l, x[5] AS c, x[6] AS v
FROM (SELECT *, list_transform(cells, lambda cell: $number) AS x, cells[1] AS cell FROM ($csv_lines))
WHERE line_no > 1 AND trim(line) <> ''
