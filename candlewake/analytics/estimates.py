"""Monitoring metrics built on mergeable sketches and counts, which keep state small at any data volume."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from candlewake.functions.times import period_start, seconds_between
from candlewake.operators.joins import skew_join
from candlewake.operators.resample import filter_priced_ticks
from candlewake.operators.segments import SegmentedSeries
from candlewake.operators.series import clean_series, filter_timestamped_bars
from candlewake.operators.universe import resolve_aliases

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 5000

# 2**14 registers give distinct counts a standard error of about 0.8%.
HLL_PRECISION = 14


def return_quantiles(bars: DataFrame, aliases: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of close-to-close ratios by month and asset class."""
    series = SegmentedSeries(clean_series(bars), ["symbol"], ["ts"], reach=1)
    returns = series.finish(
        series.rows.withColumn("ratio", col("c") / lag("c").over(series.window))
    )
    return (
        resolve_aliases(returns.where(col("ratio").isNotNull()), aliases)
        .groupBy(
            trunc(col("ts").cast("date"), "month").alias("month_start"), "asset_class"
        )
        .agg(count("*").alias("moves"), *_percentiles("ratio", 1, 50, 99))
    )


def feed_delay(
    ticks: DataFrame, late_threshold: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Summarize trade arrival latency, in seconds, for each trading hour."""
    arrivals = (
        ticks.where(col("ts").isNotNull())
        .select("tick_id", "ts", "received_at")
        .distinct()
    )
    return (
        arrivals.withColumn(
            "delay", seconds_between("ts", "received_at").cast("double")
        )
        .groupBy(period_start("ts", "60").alias("hour_start"))
        .agg(
            count("*").alias("trades"),
            count_if(col("delay") > late_threshold.total_seconds()).alias("too_late"),
            *_percentiles("delay", 50, 95, 99),
        )
    )


def _percentiles(column: str, *percents: int) -> list[Column]:
    quantiles = percentile_approx(
        column, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return [
        quantiles[index].alias(f"p{percent:02d}")
        for index, percent in enumerate(percents)
    ]


def store_cardinality(bars: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and bars by month, year and `all`, rolling up monthly HLL sketches."""
    monthly = filter_timestamped_bars(bars).groupBy(
        trunc(col("ts").cast("date"), "month").alias("month")
    )
    monthly = monthly.agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("symbol"), HLL_PRECISION).alias("symbols"),
        hll_sketch_agg(xxhash64("symbol", "ts"), HLL_PRECISION).alias("distinct_bars"),
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    estimates = [
        _distinct_count(hll_union_agg(name)).alias(name)
        for name in ("symbols", "distinct_bars")
    ]
    by_period = monthly.withColumn("period", explode(periods)).groupBy("period")
    return by_period.agg(F.sum("row_count").alias("row_count"), *estimates)


def _distinct_count(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, since an unmerged sketch's estimate depends on update order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def busiest_symbols(ticks: DataFrame, share_denominator: int = 200) -> DataFrame:
    """Return symbols that account for at least `1 / share_denominator` of a day's trades.

    Counts are exact: deduplicating redelivered ticks already requires a shuffle, so a sketch would save nothing.
    """
    trades = filter_priced_ticks(ticks).select(
        "tick_id", col("ts").cast("date").alias("bar_date"), "feed_symbol"
    )
    by_symbol = (
        trades.distinct()
        .groupBy("bar_date", "feed_symbol")
        .agg(count("*").alias("trades"))
    )
    by_day = by_symbol.groupBy("bar_date").agg(F.sum("trades").alias("day_trades"))
    return skew_join(by_symbol, by_day, ["bar_date"]).where(
        col("trades") * share_denominator >= col("day_trades")
    )
