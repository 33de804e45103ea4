SELECT file_path, if(regexp_full_match(file_path, 'data/raw/[^/]*\.csv'), file_path[10:-5], NULL) AS symbol
FROM store_files
