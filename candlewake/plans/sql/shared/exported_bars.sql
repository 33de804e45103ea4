SELECT seq, symbol, $wall_clock AS ts, x[1] AS o, x[2] AS h, x[3] AS l, x[4] AS c, x[5] AS v, x[6] AS adj_close
FROM (
    SELECT *,
        [open_text, high_text, low_text, close_text, volume_text, adj_close_text] AS cells,
        list_transform(cells, lambda cell: $number) AS x,
        date_text AS cell
    FROM history_rows
)
