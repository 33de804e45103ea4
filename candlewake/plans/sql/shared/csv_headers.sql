SELECT symbol, list_transform(cells, lambda cell: trim(cell)) AS header
FROM ($csv_lines)
WHERE line_no = 1 AND symbol IS NOT NULL
