-- Every line of every CSV file in the store. The cells of the archived files are not quoted.
SELECT file_path, line_no, line, string_split(line, ',') AS cells,
    if(contains(file_path[10:], '/'), NULL, file_path[10:-5]) AS symbol
FROM (
    SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_path, regexp_split_to_array(file_text, '\r?\n') AS lines FROM store_files)
    WHERE file_path LIKE 'data/raw/%.csv'
)
