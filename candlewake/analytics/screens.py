"""Signal screens for past crossovers, imminent crossovers and signals missed by the publish job."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    inline,
    lag,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from candlewake.functions.times import time_literal, week_start
from candlewake.operators.joins import skew_join
from candlewake.operators.legs import split_legs
from candlewake.operators.means import TrailingSum, with_trailing_sums
from candlewake.operators.segments import SegmentedSeries
from candlewake.operators.selection import get_latest_rows
from candlewake.operators.series import (
    daily_window,
    clean_series,
    filter_priced_bars,
    filter_timestamped_bars,
)
from candlewake.operators.signals import (
    BUY,
    DEFAULT_RULE,
    HOLD,
    SELL,
    Crossover,
    crossed_down,
    crossed_up,
    compute_daily_signals,
    label_direction,
    compute_segmented_signals,
    with_moving_averages,
    with_signals,
)
from candlewake.operators.universe import resolve_aliases
from candlewake.sources.history import parse_export_daily_closes

_SATURDAY, _SUNDAY = 5, 6


def crossovers_between(
    bars: DataFrame, start: datetime, end: datetime, rule: Crossover = DEFAULT_RULE
) -> DataFrame:
    """Return Buys and Sells where `start <= ts < end`, each with its previous signal, which may predate `start`."""
    series, legs = split_legs(bars.where(col("ts") < time_literal(end)), rule)
    is_signal = col("direction") != HOLD
    legs_with_offsets = series.with_earlier_sum(legs, position=col("rows"))
    return (
        series.with_earlier_max(
            legs_with_offsets,
            previous=when(is_signal, struct("position", "ts", "direction")),
        )
        .where(is_signal & (col("ts") >= time_literal(start)))
        .select(
            *("symbol", "ts", "direction", "c", "sma_s", "sma_l"),
            col("previous.ts").alias("prev_ts"),
            col("previous.direction").alias("prev_direction"),
            (col("position") - col("previous.position")).alias("bars_since"),
        )
    )


def trend_periods(
    bars: DataFrame, rule: Crossover = DEFAULT_RULE, whipsaw_bars: int = 5
) -> DataFrame:
    """Return contiguous periods with the short SMA above (`up`), below (`down`) or equal to (`level`) the long SMA."""
    series, legs = split_legs(bars, rule)
    side = col("side")
    trend_change_ts = when(col("turns"), col("ts"))
    periods = (
        series.with_earlier_max(legs, last_turn=trend_change_ts)
        .withColumn("is_last", series.is_last_row())
        .where(side.isNotNull())
        .groupBy(
            "symbol", coalesce(trend_change_ts, "last_turn").alias("start_ts"), side
        )
        .agg(
            F.max("end_ts").alias("end_ts"),
            when(side > 0, "up")
            .when(side < 0, "down")
            .otherwise("level")
            .alias("trend"),
            F.sum("rows").alias("bar_count"),
            min_by("c", "ts").alias("start_close"),
            max_by("end_close", "ts").alias("end_close"),
            bool_or("is_last").alias("ongoing"),
        )
    )
    is_whipsaw = (side != 0) & (col("bar_count") <= whipsaw_bars) & ~col("ongoing")
    return periods.withColumn("whipsaw", is_whipsaw).drop("side")


def nearest_crosses(
    bars: DataFrame, count: int = 50, rule: Crossover = DEFAULT_RULE
) -> DataFrame:
    """Return the `count` symbols closest to a crossover, with the next close that would make their SMAs equal."""
    if rule.short == rule.long:
        raise ValueError("equal windows never cross")
    recent_bars = get_latest_rows(clean_series(bars), rule.reach, order=["ts"])
    lengths = [*rule.lengths, rule.short - 1, rule.long - 1]
    sums = with_trailing_sums(
        recent_bars, Window.partitionBy("symbol").orderBy("ts"), lengths
    )

    relative_spread = TrailingSum(rule.short).relative_lead(TrailingSum(rule.long))
    retained_short_sum = TrailingSum(rule.short - 1).total()
    retained_long_sum = TrailingSum(rule.long - 1).total()
    trigger_close = (
        retained_long_sum * rule.short - retained_short_sum * rule.long
    ) / (rule.long - rule.short)
    candidates = sums.where((col("recency") == 1) & (relative_spread != 0)).select(
        "symbol",
        "ts",
        rule.mean(rule.short).alias("sma_s"),
        rule.mean(rule.long).alias("sma_l"),
        F.abs(relative_spread).alias("gap"),
        when(relative_spread < 0, BUY).otherwise(SELL).alias("awaited"),
        trigger_close.alias("trigger_close"),
    )
    rank = row_number().over(Window.orderBy("gap", "symbol"))
    nearest = candidates.orderBy("gap", "symbol").limit(count)
    return nearest.select("symbol", rank.alias("place"), *candidates.columns[1:])


def market_breadth(
    bars: DataFrame, aliases: DataFrame, rule: Crossover = DEFAULT_RULE
) -> DataFrame:
    """Count symbols with both SMAs defined, uptrends and crossovers by day and asset class."""
    return (
        resolve_aliases(
            compute_daily_signals(bars, rule).where(col("side").isNotNull()), aliases
        )
        .groupBy("bar_date", "asset_class")
        .agg(
            F.count("*").alias("symbols"),
            count_if(col("side") > 0).alias("above"),
            count_if("buy_signal").alias("buys"),
            count_if("sell_signal").alias("sells"),
        )
        .withColumn("above_share", col("above") / col("symbols"))
    )


def weekly_confirmed_signals(
    bars: DataFrame, rule: Crossover = DEFAULT_RULE
) -> DataFrame:
    """Check each daily Buy or Sell against the trend of the last weekly bar completed before it."""
    # Collect each week's few daily signals into an array to avoid joining the daily and weekly series.
    signal = when(
        col("direction") != HOLD,
        struct("bar_date", "direction", col("side").alias("daily_side")),
    )
    weekly_bars = (
        compute_daily_signals(bars, rule)
        .groupBy("symbol", week_start("bar_date").alias("week"))
        .agg(max_by("c", "bar_date").alias("c"), collect_list(signal).alias("signals"))
    )
    weekly_window = Window.partitionBy("symbol").orderBy("week")
    lagged_columns = {
        "week_start": "week",
        "weekly_sma_s": "sma_s",
        "weekly_sma_l": "sma_l",
        "weekly_side": "side",
    }
    return (
        with_moving_averages(weekly_bars, weekly_window, rule)
        .withColumns(
            {
                name: lag(source).over(weekly_window)
                for name, source in lagged_columns.items()
            }
        )
        .select("symbol", inline("signals"), *lagged_columns)
        .withColumn("confirmed", col("weekly_side") == col("daily_side"))
        .drop("weekly_side", "daily_side")
    )


def adjusted_close_signals(
    history_rows: DataFrame, rule: Crossover = DEFAULT_RULE
) -> DataFrame:
    """Return days with a signal on raw or adjusted closes. A mismatch indicates a split or dividend."""
    closes = parse_export_daily_closes(
        history_rows, {"c": "close_text", "adj_close": "adj_close_text"}
    )
    for close_col, name in (
        ("c", "raw_direction"),
        ("adj_close", "adjusted_direction"),
    ):
        closes = with_signals(closes, daily_window(), rule, close_col).select(
            *closes.columns, col("direction").alias(name)
        )
    return closes.where(
        (col("raw_direction") != HOLD) | (col("adjusted_direction") != HOLD)
    )


def signal_mode_differences(
    bars: DataFrame, rule: Crossover = DEFAULT_RULE
) -> DataFrame:
    """Return bars whose direction differs between full and partial windows, along with the cause."""
    series = SegmentedSeries(
        filter_timestamped_bars(bars).select("seq", "symbol", "ts", "c"),
        ["symbol"],
        ["ts", "seq"],
        rule.reach,
    )
    is_warming_up = lag("ts", rule.reach).over(series.window).isNull()
    compared = with_trailing_sums(series.rows, series.window, rule.lengths).select(
        *series.rows.columns,
        _direction(replace(rule, partial=False), series.window).alias(
            "strict_direction"
        ),
        _direction(replace(rule, partial=True), series.window).alias(
            "partial_direction"
        ),
        when(is_warming_up, "warm_up").otherwise("missing_close").alias("cause"),
    )
    return (
        series.finish(compared)
        .where(col("strict_direction") != col("partial_direction"))
        .drop("c")
    )


def _direction(rule: Crossover, window: WindowSpec) -> Column:
    side = rule.side()
    previous_side = lag(side).over(window)
    return label_direction(
        crossed_up(side, previous_side), crossed_down(side, previous_side)
    )


def crossovers_missed_by_publish(
    bars: DataFrame, rule: Crossover = DEFAULT_RULE
) -> DataFrame:
    """Return signals superseded by a later bar before the next publish run (midnight after each weekday)."""
    weekday = F.weekday(col("ts").cast("date"))
    days_until_run = (
        when(weekday == _SATURDAY, 3).when(weekday == _SUNDAY, 2).otherwise(1)
    )
    next_run = (
        date_add(col("ts").cast("date"), days_until_run)
        .cast("timestamp_ntz")
        .alias("next_run")
    )
    # A run can only miss a signal if the symbol has multiple new bars.
    multi_bar_runs = (
        filter_priced_bars(bars)
        .groupBy("symbol", next_run)
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("published_ts"))
        .where(col("first_ts") < col("published_ts"))
    )
    _, signals = compute_segmented_signals(bars, rule)
    crossovers = signals.where(col("direction") != HOLD).select(
        "symbol", "ts", "direction", next_run
    )
    candidates = skew_join(
        crossovers, multi_bar_runs.drop("first_ts"), ["symbol", "next_run"]
    )
    return candidates.where(col("ts") < col("published_ts"))
