-- A file's first line is skipped even if it is blank, so lines need their numbers. A small file is read as
-- one value and split, which a filter on the symbol can pass through. A large one is read in blocks.
WITH small_files AS (
    SELECT $file_path AS file_path, $symbol AS symbol, value
    FROM (SELECT $relative_path AS file, value FROM $namespace.price_files WHERE _metadata.file_size <= $small_bytes)
    WHERE $wanted
),
large_files AS (
    SELECT *, monotonically_increasing_id() AS line_id
    FROM (
        SELECT $relative_path AS file, _metadata.file_block_start AS block, value
        FROM $namespace.price_lines
        WHERE _metadata.file_size > $small_bytes
    )
    WHERE $wanted
),
lines AS (
    SELECT file_path, symbol, false AS in_large_file, 0L AS block, posexplode(split(value, '\n')) AS (line, text)
    FROM small_files
    UNION ALL
    SELECT $file_path, $symbol, true, block, row_number() OVER (PARTITION BY file, block ORDER BY line_id) - 1, value
    FROM large_files
),
cells AS (
    SELECT *, inline(array(from_csv(
        if(endswith(text, '\r'), left(text, length(text) - 1), text), $schema, map('escape', '"')
    )))
    FROM lines
    WHERE (block > 0 OR line > 0) AND text NOT RLIKE r'^ *\r?\z'
)
SELECT file_path, `time` AS time_text, $numbers, symbol, in_large_file, struct(block, line) AS line_order
FROM cells
