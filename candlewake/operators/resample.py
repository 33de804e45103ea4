"""Aggregate ticks into bars and resample bars to coarser resolutions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from candlewake.functions.numbers import finite_or_null, is_price
from candlewake.functions.times import period_start
from candlewake.operators.series import clean_series
from candlewake.schemas import OHLCV


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a timestamp and a valid price, including duplicates. Supports streaming input."""
    return ticks.where(col("ts").isNotNull() & is_price("price"))


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Drop invalid ticks and deduplicate the rest. Redelivered ticks are exact duplicates."""
    return (
        filter_priced_ticks(ticks)
        .select("tick_id", "feed_symbol", "ts", "price", "qty")
        .distinct()
    )


def as_partial_bars(ticks: DataFrame, resolution: str) -> DataFrame:
    """Convert each tick to a single-trade partial bar, keeping its sort key for later merging."""
    sort_key = struct("ts", "tick_id")
    return ticks.select(
        "feed_symbol",
        period_start("ts", resolution).alias("ts"),
        *[col("price").alias(name) for name in ("o", "h", "l", "c")],
        coalesce(finite_or_null("qty"), lit(0.0)).alias("v"),
        lit(1).cast("bigint").alias("trades"),
        sort_key.alias("first_tick"),
        sort_key.alias("last_tick"),
    )


def merge_partial_bars(partial_bars: DataFrame) -> DataFrame:
    """Merge partial bars by symbol and interval. The result can be merged again as more ticks arrive."""
    return partial_bars.groupBy("feed_symbol", "ts").agg(
        min_by("o", "first_tick").alias("o"),
        F.max("h").alias("h"),
        F.min("l").alias("l"),
        max_by("c", "last_tick").alias("c"),
        F.sum("v").alias("v"),
        F.sum("trades").alias("trades"),
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
    )


def aggregate_ticks_to_bars(ticks: DataFrame, resolution: str) -> DataFrame:
    """Aggregate valid ticks into one bar per symbol and interval. Late ticks are assigned by event time."""
    return merge_partial_bars(as_partial_bars(clean_ticks(ticks), resolution))


def resample_ticks(ticks: DataFrame, resolutions: Sequence[str]) -> DataFrame:
    """Build bars at multiple resolutions by aggregating the ticks once and rolling up the result."""
    base_bars = aggregate_ticks_to_bars(ticks, _common_resolution(resolutions))
    return _roll_up(base_bars, "feed_symbol", resolutions, "trades")


def resample_bars(bars: DataFrame, resolutions: Sequence[str]) -> DataFrame:
    """Clean the bars and resample them to multiple resolutions. Inconsistent highs and lows are not repaired."""
    series = clean_series(bars, OHLCV).withColumns(
        {name: finite_or_null(name) for name in OHLCV}
    )
    base_bars = series.groupBy(
        "symbol", period_start("ts", _common_resolution(resolutions)).alias("ts")
    ).agg(*_ohlcv_aggregates(), count("*").alias("bar_count"))
    return _roll_up(base_bars, "symbol", resolutions, "bar_count")


def _common_resolution(resolutions: Sequence[str]) -> str:
    """Return the coarsest resolution that can be rolled up to all of the given resolutions."""
    minutes = [int(resolution) for resolution in resolutions if resolution.isdecimal()]
    return str(math.gcd(*minutes)) if minutes else "D"


def _roll_up(
    bars: DataFrame, symbol_col: str, resolutions: Sequence[str], count_col: str
) -> DataFrame:
    periods = [
        struct(
            lit(resolution).alias("resolution"),
            period_start("ts", resolution).alias("period"),
        )
        for resolution in resolutions
    ]
    # Periods per symbol are bounded by the date range, so one shuffle by symbol is enough for all resolutions.
    return (
        bars.repartition(symbol_col)
        .select("*", inline(array(*periods)))
        .groupBy("resolution", symbol_col, col("period").alias("ts"))
        .agg(*_ohlcv_aggregates(), F.sum(count_col).alias(count_col))
    )


def _ohlcv_aggregates() -> list[Column]:
    return [
        min_by("o", when(col("o").isNotNull(), col("ts"))).alias("o"),
        F.max("h").alias("h"),
        F.min("l").alias("l"),
        max_by("c", "ts").alias("c"),
        F.sum("v").alias("v"),
    ]
