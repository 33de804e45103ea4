"""Parsers for daily price history, from a flat text export or from downloads with their own headers."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    lower,
    make_interval,
    posexplode_outer,
    struct,
    transform,
    when,
    zeroifnull,
)

from candlewake.functions.cells import last_index
from candlewake.functions.numbers import parse_number
from candlewake.functions.times import parse_wall_clock, time_literal
from candlewake.operators.selection import keep_first, with_column_no_pushdown

# Source column for each bar field, in downloads (case-insensitive) and in the flat export.
DOWNLOAD_HEADERS = {"o": "open", "h": "high", "l": "low", "c": "close", "v": "volume"}
EXPORT_COLUMNS = {
    "o": "open_text",
    "h": "high_text",
    "l": "low_text",
    "c": "close_text",
    "v": "volume_text",
}

# A trailing period such as "2y", "6mo", "4wk" or "30d", and the make_interval argument for each unit.
_PERIOD = re.compile(r"(\d+)(y|mo|wk|d)")
_PERIOD_UNITS = {"y": "years", "mo": "months", "wk": "weeks", "d": "days"}


@dataclass(frozen=True)
class HistoryRange:
    """A time range: `start <= ts < end` if either bound is set, otherwise the trailing `period` ending at `as_of`."""

    as_of: datetime | None = None
    start: datetime | None = None
    end: datetime | None = None
    period: str = "2y"

    def __post_init__(self) -> None:
        if not (self.as_of or self.start or self.end):
            raise ValueError("a history range needs a start, an end or an as_of time")
        if not _PERIOD.fullmatch(self.period):
            raise ValueError(
                f"a period is a number followed by y, mo, wk or d, not {self.period!r}"
            )

    def contains(self, ts: Column) -> Column:
        if self.start or self.end:
            start = time_literal(self.start or datetime.min)
            end = time_literal(self.end or datetime.max)
        else:
            count, unit = _PERIOD.fullmatch(self.period).groups()
            end = time_literal(self.as_of)
            start = end - make_interval(**{_PERIOD_UNITS[unit]: lit(int(count))})
        return (ts >= start) & (ts < end)


def parse_export_bars(
    history_rows: DataFrame, columns: Mapping[str, str] = EXPORT_COLUMNS
) -> DataFrame:
    """Parse every export row into a typed bar in exchange wall-clock time. Malformed cells become null."""
    numeric_cols = [
        parse_number(source).alias(name) for name, source in columns.items()
    ]
    bar_struct = struct(parse_wall_clock("date_text").alias("ts"), *numeric_cols)
    return with_column_no_pushdown(history_rows, "bar", bar_struct).select(
        "seq", "symbol", "bar.*"
    )


def parse_export_daily_closes(
    history_rows: DataFrame, close_cols: Mapping[str, str]
) -> DataFrame:
    """Return the first export row per symbol and date in which all `close_cols` are positive."""
    bars = parse_export_bars(history_rows, close_cols).where(col("ts").isNotNull())
    for name in close_cols:
        bars = bars.where(col(name) > 0)
    closes_df = bars.select(
        "symbol", col("ts").cast("date").alias("bar_date"), "seq", *close_cols
    )
    return keep_first(closes_df, ["symbol", "bar_date"], ["seq"]).drop("seq")


def select_requested_ranges(
    bars: DataFrame, requests: Mapping[str, HistoryRange]
) -> DataFrame:
    """Select the bars in each requested range in a single pass, tagged with the `request` name."""
    matches = [
        when(time_range.contains(col("ts")), name)
        for name, time_range in requests.items()
    ]
    tagged_df = bars.select(explode(array(*matches)).alias("request"), "*")
    return tagged_df.where(col("request").isNotNull())


def get_latest_downloads(downloads: DataFrame) -> DataFrame:
    """Return the latest download for each symbol. The aggregation uses only IDs, so it shuffles no cell data."""
    latest_ids = downloads.groupBy("symbol").agg(F.max("frame_id").alias("frame_id"))
    return downloads.join(latest_ids.select("frame_id"), "frame_id", "left_semi")


def resolve_headers(downloads: DataFrame) -> DataFrame:
    """Add `layout` (the position of each bar field) and `problem` (the validation error, or null if valid).

    A column's name is its first non-empty header level, ignoring case. Duplicate names resolve to the last
    occurrence. The timestamp comes from `Date`, falling back to `Datetime` and then the first column.
    """

    def get_column_name(levels: Column) -> Column:
        return lower(get(F.filter(levels, lambda level: level != ""), 0))

    names = col("names")
    ts_index = coalesce(
        last_index(names, "date"), last_index(names, "datetime"), lit(0)
    )
    field_indices = [
        last_index(names, header).alias(field)
        for field, header in DOWNLOAD_HEADERS.items()
    ]
    missing_headers = array_except(lit(list(DOWNLOAD_HEADERS.values())), names)
    error = when(zeroifnull(array_size("cells")) == 0, "no_data").when(
        ~array_size(missing_headers).eqNullSafe(0), "missing_column"
    )
    named_df = downloads.withColumn("names", transform("headers", get_column_name))
    return named_df.withColumns(
        {"layout": struct(ts_index.alias("ts"), *field_indices), "problem": error}
    ).drop("names")


def explode_downloads(resolved_df: DataFrame) -> DataFrame:
    """Explode each download into one bar per row, with `seq` as the row's position in the download.

    An invalid download yields a single row with null bar fields and its `problem`.
    """

    def get_cell(field: str) -> Column:
        return get("row", col("layout")[field])

    valid_cells = when(col("problem").isNull(), col("cells"))
    exploded_df = resolved_df.select(
        "*", posexplode_outer(valid_cells).alias("seq", "row")
    )
    numeric_cols = [
        parse_number(get_cell(field)).alias(field) for field in DOWNLOAD_HEADERS
    ]
    parsed_df = with_column_no_pushdown(
        exploded_df,
        "bar",
        struct(parse_wall_clock(get_cell("ts")).alias("ts"), *numeric_cols),
    )
    return parsed_df.select(
        "frame_id", "symbol", "problem", col("seq").cast("bigint"), "bar.*"
    )
