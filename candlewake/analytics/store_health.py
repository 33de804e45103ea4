"""Data quality checks for stored bars, covering issues that suppress or distort signals."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from candlewake.functions.numbers import finite_or_null, is_finite, same_price
from candlewake.functions.times import time_literal, week_start
from candlewake.operators.joins import skew_join
from candlewake.operators.segments import SegmentedSeries
from candlewake.operators.selection import get_latest_rows
from candlewake.operators.series import (
    daily_window,
    clean_series,
    filter_complete_bars,
    compute_daily_returns,
    get_daily_closes,
    filter_timestamped_bars,
)
from candlewake.operators.signals import DEFAULT_RULE, Crossover
from candlewake.operators.spreading import repartition_by_key, repartition_by_range
from candlewake.operators.universe import (
    distinct_symbols,
    resolve_aliases,
    filter_to_symbols,
)
from candlewake.schemas import OHLCV
from candlewake.sources.history import parse_export_daily_closes


def audit_store(bars: DataFrame) -> DataFrame:
    """Count the rows that fail each data quality check, per symbol. A row can fail several checks."""
    open_, high, low, close, volume = (col(name) for name in OHLCV)
    checks = {
        "no_time": col("ts").isNull(),
        "no_close": close.isNull(),
        "no_other": open_.isNull() | high.isNull() | low.isNull() | volume.isNull(),
        "non_positive": least(open_, high, low, close) <= 0,
        "bad_range": (greatest(open_, low, close) > high) | (least(open_, close) < low),
        "negative_volume": volume < 0,
    }
    sanitized = bars.withColumns({name: finite_or_null(name) for name in OHLCV})
    flagged = sanitized.select(
        "symbol", "seq", "ts", *[check.alias(name) for name, check in checks.items()]
    )
    series = SegmentedSeries(flagged, ["symbol"], ["seq"])
    counts = (
        series.with_earlier_max(series.rows, mark=col("ts"))
        .groupBy("symbol")
        .agg(
            count("*").alias("row_count"),
            *[count_if(name).alias(name) for name in checks],
            count_if(col("ts") < col("mark")).alias("late"),
        )
    )
    times = repartition_by_range(
        filter_timestamped_bars(bars).select("symbol", "ts"),
        series.estimated_rows,
        "symbol",
        "ts",
    )
    duplicate_counts = times.groupBy("symbol").agg(
        (count("ts") - count_distinct("ts")).alias("repeated")
    )
    audit = skew_join(counts, duplicate_counts, ["symbol"], "left")
    return audit.select(
        "symbol", "row_count", *checks, zeroifnull("repeated").alias("repeated"), "late"
    )


def watchlist_coverage(
    symbols: DataFrame,
    bars: DataFrame,
    as_of: datetime,
    rule: Crossover = DEFAULT_RULE,
    stale_after: timedelta = timedelta(days=7),
) -> DataFrame:
    """Report whether each tracked or stored symbol is `ready` to signal at `as_of`, or the reason it is not."""
    min_bars = rule.reach + 1
    prior_bars = bars.where(col("ts") < time_literal(as_of))
    prior_ts = when(col("ts") < time_literal(as_of), col("ts"))
    stats = bars.groupBy("symbol").agg(
        count(prior_ts).alias("bar_count"), F.max(prior_ts).alias("last_ts")
    )
    closes = (
        get_latest_rows(prior_bars, min_bars)
        .groupBy("symbol")
        .agg(count_if(is_finite("c")).alias("closes"))
    )
    status = (
        when(col("tracked").isNull(), "untracked")
        .when(col("last_ts").isNull(), "no_data")
        .when(col("last_ts") < time_literal(as_of - stale_after), "stale")
        .when(col("bar_count") < min_bars, "too_short")
        .when(col("closes") < min_bars, "blanked")
        .otherwise("ready")
    )
    tracked = distinct_symbols(symbols).withColumn("tracked", lit(True))
    all_symbols = stats.join(closes, "symbol", "left").join(tracked, "symbol", "full")
    return all_symbols.select(
        "symbol",
        status.alias("status"),
        zeroifnull("bar_count").alias("bar_count"),
        "last_ts",
    )


def calendar_gaps(bars: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find missing date ranges. Bars are expected daily for crypto and on weekdays, including holidays, for stocks."""
    dates = (
        filter_complete_bars(bars)
        .select("symbol", col("ts").cast("date").alias("bar_date"))
        .distinct()
    )
    date_pairs = dates.select(
        "symbol",
        col("bar_date").alias("last_date"),
        lead("bar_date").over(daily_window()).alias("next_date"),
    )
    days_between = datediff("next_date", "last_date") - 1
    weekdays_between = _weekdays_before(col("next_date")) - _weekdays_before(
        date_add("last_date", 1)
    )
    missing_days = (
        when(col("asset_class") == "crypto", days_between)
        .otherwise(weekdays_between)
        .cast("int")
    )
    gaps = resolve_aliases(date_pairs.where(days_between > 0), aliases).drop(
        "feed_symbol"
    )
    return gaps.withColumn("missing_days", missing_days).where(col("missing_days") > 0)


def _weekdays_before(day: Column) -> Column:
    """Count the weekdays from a fixed reference Monday up to, but excluding, `day`."""
    return floor(unix_date(week_start(day)) / 7) * 5 + least(weekday(day), lit(5))


def days_with_multiple_timestamps(bars: DataFrame) -> DataFrame:
    """Find dates with more than one timestamp in a daily series.

    Symbols with three or more bars on most of their days are treated as intraday and excluded.
    """
    row_count = bars.count()
    dated_bars = clean_series(bars).withColumn("bar_date", col("ts").cast("date"))
    daily_stats = repartition_by_key(
        dated_bars, row_count, "symbol", "bar_date"
    ).groupBy("symbol", "bar_date")
    daily_stats = daily_stats.agg(
        count("*").alias("bar_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        min_by("c", "ts").alias("first_close"),
        max_by("c", "ts").alias("last_close"),
    )
    intraday_fraction = avg((col("bar_count") >= 3).cast("int")).over(
        Window.partitionBy("symbol")
    )
    return (
        repartition_by_key(daily_stats, row_count, "symbol")
        .withColumn("intraday", intraday_fraction > 0.5)
        .where(~col("intraday") & (col("bar_count") >= 2))
        .select(
            *daily_stats.columns,
            same_price("first_close", "last_close").alias("same_close"),
        )
    )


def reconcile_with_history(bars: DataFrame, history_rows: DataFrame) -> DataFrame:
    """Return daily close mismatches between the history export and the store, for exported symbols only."""
    exported = parse_export_daily_closes(history_rows, {"history_close": "close_text"})
    stored = get_daily_closes(filter_to_symbols(bars, history_rows)).withColumnRenamed(
        "c", "stored_close"
    )
    status = (
        when(col("stored_close").isNull(), "history_only")
        .when(col("history_close").isNull(), "store_only")
        .when(~same_price("history_close", "stored_close"), "differs")
    )
    return (
        exported.join(stored, ["symbol", "bar_date"], "full")
        .select(
            "symbol",
            "bar_date",
            status.alias("status"),
            "history_close",
            "stored_close",
        )
        .where(col("status").isNotNull())
    )


def price_jumps(
    bars: DataFrame, upper_ratio: float = 1.8, lower_ratio: float = 0.55
) -> DataFrame:
    """Detect jumps in daily closes: a `spike` if an adjacent close jumps the opposite way, else a `level_shift`."""
    ratio, jump = col("ratio"), col("jump")
    is_spike = (lag(jump).over(daily_window()) == -jump) | (
        lead(jump).over(daily_window()) == -jump
    )
    return (
        get_daily_closes(bars)
        .withColumn("prev_close", lag("c").over(daily_window()))
        .withColumn("ratio", col("c") / col("prev_close"))
        .withColumn(
            "jump", when(ratio >= upper_ratio, 1).when(ratio <= lower_ratio, -1)
        )
        .withColumn("kind", when(is_spike, "spike").otherwise("level_shift"))
        .where(jump.isNotNull())
        .select("symbol", "bar_date", "prev_close", "c", "ratio", "kind")
    )


def clipped_return_outliers(bars: DataFrame, num_stddevs: float = 5.0) -> DataFrame:
    """Find outliers in daily returns by iterative sigma clipping. `round_no` is the iteration that removed each.

    One extreme bad print inflates the standard deviation and masks smaller outliers, which later iterations detect.
    """

    def find_outliers(returns: pa.Table) -> pa.Table:
        returns = returns.sort_by("bar_date")
        removal_rounds = _clipping_passes(returns["log_return"].to_numpy(), num_stddevs)
        return returns.append_column("round_no", pa.array(removal_rounds)).filter(
            pa.array(removal_rounds > 0)
        )

    schema = "symbol string, bar_date date, log_return double, round_no int"
    return (
        compute_daily_returns(bars)
        .groupBy("symbol")
        .applyInArrow(find_outliers, schema)
    )


def _clipping_passes(values: np.ndarray, num_stddevs: float) -> np.ndarray:
    """Return the 1-based clipping iteration that removes each value, or 0 if it is retained."""
    removal_rounds = np.zeros(len(values), dtype=np.int32)
    while (remaining := removal_rounds == 0).any():
        stddev = values[remaining].std()
        is_outlier = remaining & (
            np.abs(values - values[remaining].mean()) > num_stddevs * stddev
        )
        if stddev == 0 or not is_outlier.any():
            break
        removal_rounds[is_outlier] = removal_rounds.max() + 1
    return removal_rounds
