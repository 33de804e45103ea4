"""Clean and deduplicate stored bars into the time series used by signals and reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    lag,
    lead,
    log,
    max_by,
    sequence,
    struct,
    unix_date,
)

from candlewake.functions.numbers import is_finite, is_price, nan_to_null
from candlewake.operators.segments import with_row_number
from candlewake.operators.selection import keep_last
from candlewake.operators.spreading import repartition_by_key
from candlewake.schemas import OHLCV


def filter_timestamped_bars(bars: DataFrame) -> DataFrame:
    """Return bars with a non-null timestamp, regardless of their other values."""
    return bars.where(col("ts").isNotNull())


def filter_complete_bars(bars: DataFrame) -> DataFrame:
    """Return bars with a timestamp and a finite close. Open, high, low and volume may be missing."""
    return filter_timestamped_bars(bars).where(is_finite("c"))


def filter_priced_bars(bars: DataFrame) -> DataFrame:
    """Return bars with a timestamp and a valid close price, which is safe to use as a divisor."""
    return filter_timestamped_bars(bars).where(is_price("c"))


def replace_nan_with_null(bars: DataFrame) -> DataFrame:
    """Replace NaN with null in the OHLCV columns."""
    return bars.withColumns({name: nan_to_null(name) for name in OHLCV})


def sort_by_time(bars: DataFrame) -> DataFrame:
    """Add `row_no` within each symbol, ordered by timestamp (nulls last) and then arrival sequence."""
    flagged = bars.withColumn("untimed", col("ts").isNull())
    return with_row_number(
        flagged, ["symbol"], ["untimed", "ts", "seq"], "row_no"
    ).drop("untimed")


def clean_series(bars: DataFrame, columns: Sequence[str] = ("c",)) -> DataFrame:
    """Deduplicate bars with a valid close by symbol and timestamp, keeping the latest arrival."""
    valid_bars = filter_priced_bars(bars).select("symbol", "ts", "seq", *columns)
    return keep_last(
        repartition_by_key(valid_bars, bars.count(), "symbol", "ts"),
        ["symbol", "ts"],
        ["seq"],
    ).drop("seq")


def get_daily_closes(bars: DataFrame) -> DataFrame:
    """Return the last valid close per symbol and day as `symbol, bar_date, c`."""
    daily_groups = filter_priced_bars(bars).groupBy(
        "symbol", col("ts").cast("date").alias("bar_date")
    )
    return daily_groups.agg(max_by("c", struct("ts", "seq")).alias("c"))


def daily_window() -> WindowSpec:
    """Return a per-symbol window ordered by date. With at most one row per day, it needs no segmenting."""
    return Window.partitionBy("symbol").orderBy("bar_date")


def log_return(periods: int = 1) -> Column:
    """Compute the natural log return of the close over `periods` rows of a daily series."""
    return log(col("c") / lag("c", periods).over(daily_window()))


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute daily returns as `symbol, bar_date, log_return`, excluding each symbol's first day."""
    return (
        get_daily_closes(bars)
        .select("symbol", "bar_date", log_return().alias("log_return"))
        .dropna()
    )


def fill_calendar_days(bars: DataFrame) -> DataFrame:
    """Forward-fill closes over every calendar day from each symbol's first date to its last."""
    fill_end_date = coalesce(
        date_sub(lead("bar_date").over(daily_window()), 1), "bar_date"
    )
    date_ranges = get_daily_closes(bars).select(
        "symbol",
        "c",
        col("bar_date").alias("source_date"),
        fill_end_date.alias("until"),
    )
    days = date_ranges.withColumn(
        "day", explode(sequence(unix_date("source_date"), unix_date("until")))
    )
    bar_date = date_from_unix_date("day")
    is_filled = col("source_date") < bar_date
    return days.select(
        "symbol",
        bar_date.alias("bar_date"),
        "c",
        "source_date",
        is_filled.alias("filled"),
    )
