SELECT frame_id, symbol, is_latest, seq, $wall_clock AS ts,
    x[places[3]] AS o, x[places[4]] AS h, x[places[5]] AS l, x[places[6]] AS c, x[places[7]] AS v
FROM (
    SELECT *, list_transform(line, lambda cell: $number) AS x, line[coalesce(places[1], places[2], 1)] AS cell
    FROM (
        SELECT frame_id, symbol, is_latest, places, unnest(cells) AS line, generate_subscripts(cells, 1) - 1 AS seq
        FROM ($downloads)
        WHERE status = 'written'
    )
)
