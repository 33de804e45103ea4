-- A long series is cut into segments, so that no task gets all of it. A view must stay right as its files
-- change, so the cuts are found by the query itself. Rows are counted in cells: an hour, or within a crowded
-- hour a run of lines of one instant and file. A cut falls where the running count passes a multiple of the
-- segment size, and the cells just before it also go to the next segment.
WITH runs AS (
    SELECT symbol, hour, own_run, count(*) AS row_count, sum(count(*)) OVER (PARTITION BY symbol, hour) AS hour_rows
    FROM ($placed_prices)
    WHERE may_be_long
    GROUP BY symbol, hour, own_run
),
cells AS (
    SELECT symbol, hour, if(hour_rows > $segment_rows, own_run, NULL) AS run, sum(row_count) AS row_count
    FROM runs
    GROUP BY ALL
),
counted_cells AS (
    SELECT *, sum(row_count) OVER (PARTITION BY symbol ORDER BY hour, run) AS rows_through
    FROM cells
),
routes AS (
    SELECT
        symbol, hour, run,
        (rows_through - row_count) DIV $segment_rows AS home,
        collect_set(rows_through DIV $segment_rows) OVER (
            PARTITION BY symbol ORDER BY rows_through RANGE BETWEEN CURRENT ROW AND $reach FOLLOWING
        ) AS needed_by
    FROM counted_cells
),
segments AS (
    SELECT
        p.*,
        coalesce(r.home, 0L) AS home,
        -- Decimals make the sums exact, so that flat prices never signal.
        CAST(p.c - p.bulk * pow(2, 59) AS decimal(26, 8)) AS price,
        explode(coalesce(array_union(array(r.home), r.needed_by), array(0L))) AS segment
    -- A row asks for the route of its hour and for that of its run. Exactly one of the two exists.
    FROM (SELECT *, explode(if(may_be_long, array(NULL, own_run), array(NULL))) AS run FROM ($placed_prices)) p
    LEFT JOIN routes r ON p.symbol <=> r.symbol AND p.hour = r.hour AND p.run <=> r.run
    WHERE r.home IS NOT NULL OR NOT p.may_be_long
),
running AS (
    SELECT
        *,
        coalesce(sum(price) OVER so_far, 0) AS total,
        count(price) OVER so_far AS closes,
        sum(bulk) OVER short_frame * pow(2, 59) AS short_bulk,
        sum(bulk) OVER long_frame * pow(2, 59) AS long_bulk
    FROM segments
    WINDOW
        so_far AS (PARTITION BY symbol, segment ORDER BY ts, file_path, line_order ROWS UNBOUNDED PRECEDING),
        short_frame AS (PARTITION BY symbol, segment ORDER BY ts, file_path, line_order ROWS $short - 1 PRECEDING),
        long_frame AS (PARTITION BY symbol, segment ORDER BY ts, file_path, line_order ROWS $long - 1 PRECEDING)
),
sums AS (
    SELECT
        *,
        CAST(total - lag(total, $short, 0) OVER series AS decimal(29, 8)) AS short_total,
        CAST(total - lag(total, $long, 0) OVER series AS decimal(29, 8)) AS long_total,
        CAST(nullif(closes - lag(closes, $short, 0) OVER series, 0) AS decimal(7, 0)) AS short_closes,
        CAST(nullif(closes - lag(closes, $long, 0) OVER series, 0) AS decimal(7, 0)) AS long_closes
    FROM running
    WINDOW series AS (PARTITION BY symbol, segment ORDER BY ts, file_path, line_order)
),
sides AS (
    SELECT *, sign(
        (short_bulk * long_closes - long_bulk * short_closes) + (short_total * long_closes - long_total * short_closes)
    ) AS side
    FROM sums
),
turns AS (
    SELECT *, lag(side) OVER (PARTITION BY symbol, segment ORDER BY ts, file_path, line_order) AS previous_side
    FROM sides
)
SELECT
    symbol, ts, o, h, l, c, v,
    (short_bulk + short_total) / double(short_closes) AS sma_s,
    (long_bulk + long_total) / double(long_closes) AS sma_l,
    side > 0 AND previous_side <= 0 AS buy_signal,
    side < 0 AND previous_side >= 0 AS sell_signal
FROM turns
WHERE segment = home
