SELECT *,
    CASE
        WHEN coalesce(len(cells), 0) = 0 THEN 'no_data'
        WHEN list_count(places[3:]) < 5 THEN 'missing_column'
        ELSE 'written'
    END AS status,
    frame_id = max(frame_id) OVER (PARTITION BY symbol) AS is_latest
FROM (
    SELECT *, list_transform(
        ['date', 'datetime', 'open', 'high', 'low', 'close', 'volume'],
        lambda name: len(names) + 1 - list_position(list_reverse(names), name)
    ) AS places
    FROM (
        SELECT *,
            list_transform(headers, lambda levels: lower(list_filter(levels, lambda part: part <> '')[1])) AS names
        FROM history_frames
    )
)
