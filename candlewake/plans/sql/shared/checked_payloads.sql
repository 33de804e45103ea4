WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM (SELECT DISTINCT * FROM candle_payloads)
),
opened AS (
    SELECT *,
        list_transform(['t', 'o', 'h', 'l', 'c', 'v'], lambda name: json_extract(body, name)) AS arrays,
        coalesce(
            json_extract_string(body, 's') = 'ok'
            AND json_extract(body, 't')::VARCHAR NOT IN ('null', '[]', '{}', '""'),
            false
        ) AS offers_bars
    FROM parsed
)
SELECT *,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN NOT offers_bars THEN NULL
        WHEN len(list_filter(arrays, lambda a: json_type(a) = 'ARRAY')) < 6 THEN 'missing_array'
        WHEN list_unique(list_transform(arrays, lambda a: json_array_length(a))) > 1 THEN 'ragged_arrays'
        WHEN list_has_any(
            flatten(list_transform(arrays, lambda a: json_type(a, '$[*]'))), ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']
        ) THEN 'bad_value'
    END AS reason
FROM opened
