SELECT payload_id, pos::INT AS pos, batch_id, fetched_at, symbol, make_timestamp((x[1] * 1e6)::BIGINT) AS ts,
    x[2] AS o, x[3] AS h, x[4] AS l, x[5] AS c, x[6] AS v
FROM (
    SELECT *, list_transform(numbers, lambda a: a[pos + 1]) AS x
    FROM (
        SELECT *, unnest(range(len(numbers[1]))) AS pos
        FROM (
            SELECT payload_id, batch_id, fetched_at, symbol, list_transform(arrays, lambda a: a::DOUBLE[]) AS numbers
            FROM ($checked_payloads)
            WHERE reason IS NULL AND offers_bars
        )
    )
)
WHERE x[1] IS NOT NULL AND x[5] IS NOT NULL
