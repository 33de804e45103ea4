SELECT
    *,
    in_large_file OR symbol IS NULL AS may_be_long,
    24L * unix_date(CAST(ts AS date)) + hour(ts) AS hour,
    struct(ts, file_path, line_order.block, line_order.line DIV $segment_rows AS lines) AS own_run,
    -- Whole multiples of 2^59 are totalled apart, so that an absurd print cannot overflow the decimals.
    rint(c / pow(2, 59)) AS bulk
FROM $namespace.prices
