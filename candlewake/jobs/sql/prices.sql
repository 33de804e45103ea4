SELECT symbol, try_cast(trim(time_text) AS timestamp_ntz) AS ts, o, h, l, c, v, file_path, in_large_file, line_order
FROM $namespace.raw_prices
WHERE time_text RLIKE $time_pattern AND try_cast(trim(time_text) AS timestamp_ntz) IS NOT NULL
