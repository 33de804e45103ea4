"""Backtests of the crossover strategy, excluding transaction costs.

A position opens at a Buy's close, unless one is already open, and exits at the next Sell's close. A row
is therefore held if and only if the preceding signal was a Buy, so no row-by-row simulation is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    product,
    quarter,
    struct,
    trunc,
    when,
    year,
)

from candlewake.operators.legs import split_legs
from candlewake.operators.means import with_trailing_sums
from candlewake.operators.medians import compute_exact_medians
from candlewake.operators.series import daily_window, get_daily_closes
from candlewake.operators.signals import (
    BUY,
    DEFAULT_RULE,
    SELL,
    Crossover,
    compute_daily_signals,
)
from candlewake.session import materialize

SWEEP_GRID = tuple(
    Crossover(short, long)
    for short in (5, 10, 20, 50)
    for long in (20, 50, 100, 200)
    if short < long
)
WALK_FORWARD_CHOICES = (
    Crossover(5, 20),
    Crossover(10, 50),
    Crossover(20, 50),
    Crossover(20, 100),
)


def round_trips(bars: DataFrame, rule: Crossover = DEFAULT_RULE) -> DataFrame:
    """Return one row per position. Open positions have a null exit and are valued at the latest close."""
    series, legs = split_legs(bars, rule)
    is_buy = col("direction") == BUY
    is_sell = col("direction") == SELL
    buy_ts = when(is_buy, col("ts"))
    sell_ts = when(is_sell, col("ts"))
    is_held = coalesce(col("last_buy") > col("last_sell"), col("last_buy").isNotNull())
    # When a leg starts with a Sell, only its first row belongs to the position.
    exit_overrides = {"rows": lit(1), "end_close": col("c"), "lowest_close": col("c")}
    entry_close = min_by("c", "ts")
    return (
        series.with_earlier_max(legs, last_buy=buy_ts, last_sell=sell_ts)
        .where(is_held | is_buy)
        .withColumns(
            {
                name: when(is_sell, value).otherwise(col(name))
                for name, value in exit_overrides.items()
            }
        )
        .groupBy("symbol", "last_sell")
        .agg(
            F.min("ts").alias("entry_ts"),
            entry_close.alias("entry_close"),
            F.max(sell_ts).alias("exit_ts"),
            max_by("c", sell_ts).alias("exit_close"),
            (F.sum("rows") - 1).alias("bars_held"),
            (max_by("end_close", "ts") / entry_close).alias("growth"),
            (F.min("lowest_close") / entry_close).alias("worst_ratio"),
        )
        .drop("last_sell")
    )


def strategy_performance(bars: DataFrame, rule: Crossover = DEFAULT_RULE) -> DataFrame:
    """Compute the daily strategy's growth and maximum drawdown per symbol, alongside buy-and-hold growth."""
    cumulative_window = daily_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _daily_positions(bars, rule)
        .withColumn(
            "equity", product(coalesce("held_growth", lit(1.0))).over(cumulative_window)
        )
        .withColumn("of_peak", col("equity") / F.max("equity").over(cumulative_window))
        .groupBy("symbol")
        .agg(
            count("*").alias("bar_count"),
            count("held_growth").alias("bars_held"),
            count_if(col("buy_signal") & col("held_growth").isNull()).alias("trades"),
            max_by("equity", "bar_date").alias("growth"),
            (max_by("c", "bar_date") / min_by("c", "bar_date")).alias("hold_growth"),
            F.min("of_peak").alias("worst_ratio"),
        )
    )


def portfolio_equity_curve(
    bars: DataFrame, rule: Crossover = DEFAULT_RULE
) -> DataFrame:
    """Compute the equity curve of an equal-weight portfolio of the symbols held each day."""
    daily = _daily_positions(bars, rule).groupBy("bar_date")
    daily = daily.agg(
        count("held_growth").alias("held"),
        coalesce(avg("held_growth"), lit(1.0)).alias("day_growth"),
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    return daily.withColumn(
        "equity", product("day_growth").over(Window.orderBy("bar_date"))
    )


def _daily_positions(bars: DataFrame, rule: Crossover) -> DataFrame:
    """Return daily signals with `held_growth`: close / previous close while in a position, otherwise null."""
    signal_sign = _signal_sign(col("side"), col("previous_side"))
    return compute_daily_signals(bars, rule).withColumn(
        "held_growth", when(_is_held(signal_sign), _daily_growth_factor())
    )


def _signal_sign(side: Column, previous_side: Column) -> Column:
    """Return 1 for a Buy, -1 for a Sell and null otherwise."""
    return when((side != 0) & (side != previous_side), side)


def _is_held(signal_sign: Column) -> Column:
    return (
        last(signal_sign, ignorenulls=True).over(
            daily_window().rowsBetween(Window.unboundedPreceding, -1)
        )
        > 0
    )


def _daily_growth_factor() -> Column:
    return col("c") / lag("c").over(daily_window())


def _daily_sides(bars: DataFrame, rules: Sequence[Crossover]) -> DataFrame:
    """Return daily closes with `day_growth` and arrays of each rule's current and previous side.

    All rules share one shuffle, one sort and one set of running totals.
    """
    sums = with_trailing_sums(
        get_daily_closes(bars),
        daily_window(),
        [length for rule in rules for length in rule.lengths],
    )
    sides = sums.select(
        "symbol",
        "bar_date",
        "c",
        array(*[rule.side() for rule in rules]).alias("sides"),
    )
    return sides.withColumns(
        {
            "previous_sides": lag("sides").over(daily_window()),
            "day_growth": _daily_growth_factor(),
        }
    )


def _window_fields(rule: Crossover) -> list[Column]:
    return [lit(rule.short).alias("short_win"), lit(rule.long).alias("long_win")]


def window_sweep(bars: DataFrame, rules: Sequence[Crossover] = SWEEP_GRID) -> DataFrame:
    """Compute signal counts and strategy growth on daily closes for each symbol and rule."""
    signal_columns = {
        f"turn_{i}": _signal_sign(col("sides")[i], col("previous_sides")[i])
        for i in range(len(rules))
    }
    positions = (
        _daily_sides(bars, rules)
        .withColumns(signal_columns)
        .withColumns(
            {f"held_after_{name}": _is_held(col(name)) for name in signal_columns}
        )
    )
    results = [
        struct(
            *_window_fields(rule),
            count_if(col(name) > 0).alias("buys"),
            count_if(col(name) < 0).alias("sells"),
            product(
                when(col(f"held_after_{name}"), col("day_growth")).otherwise(1.0)
            ).alias("growth"),
        )
        for rule, name in zip(rules, signal_columns, strict=True)
    ]
    return (
        positions.groupBy("symbol")
        .agg(array(*results).alias("results"))
        .select("symbol", inline("results"))
    )


def walk_forward(
    bars: DataFrame,
    candidate_rules: Sequence[Crossover] = WALK_FORWARD_CHOICES,
    default_rule: Crossover = DEFAULT_RULE,
    training_quarters: int = 4,
    min_training_rows: int = 150,
) -> DataFrame:
    """For each symbol and quarter, select the best rule from prior quarters and evaluate it out of sample.

    A rule holds a position on any row where the previous row's short SMA was above its long SMA.
    Training growth is compared to nine significant digits, and ties go to the earlier candidate.
    """
    rules = list(dict.fromkeys([*candidate_rules, default_rule]))
    growth_aggs = [
        product(
            when(col("previous_sides")[i] > 0, col("day_growth")).otherwise(1.0)
        ).alias(f"test_{i}")
        for i in range(len(rules))
    ]
    by_quarter = _daily_sides(bars, rules).groupBy(
        "symbol", trunc("bar_date", "quarter").alias("quarter_start")
    )
    quarter_number = year("quarter_start") * 4 + quarter("quarter_start")
    training_window = (
        Window.partitionBy("symbol")
        .orderBy(quarter_number)
        .rangeBetween(-training_quarters, -1)
    )
    quarterly_growth = by_quarter.agg(
        count("*").alias("rows"), *growth_aggs
    ).withColumns(
        {"rows": F.sum("rows").over(training_window)}
        | {
            f"train_{i}": product(f"test_{i}").over(training_window)
            for i in range(len(rules))
        }
    )
    candidates = [
        struct(
            format_string("%.8e", f"train_{i}").try_cast("double").alias("merit"),
            lit(-i).alias("precedence"),
            *_window_fields(rule),
            col(f"train_{i}").alias("train_growth"),
            col(f"test_{i}").alias("test_growth"),
        )
        for i, rule in enumerate(rules)
        if rule in candidate_rules
    ]
    return (
        quarterly_growth.where(col("rows") >= min_training_rows)
        .withColumn("best", array_max(array(*candidates)))
        .select(
            "symbol",
            "quarter_start",
            "best.*",
            col(f"test_{rules.index(default_rule)}").alias("default_growth"),
        )
        .drop("merit", "precedence")
    )


def forward_returns(
    bars: DataFrame,
    horizons: Sequence[int] = (1, 5, 20, 60),
    rule: Crossover = DEFAULT_RULE,
) -> DataFrame:
    """Summarize forward returns across all symbols by signal direction and horizon, measured in daily rows."""
    horizon_ratios = [
        struct(
            lit(horizon).alias("horizon"),
            (lead("c", horizon).over(daily_window()) / col("c")).alias("ratio"),
        )
        for horizon in horizons
    ]
    observations = materialize(
        compute_daily_signals(bars, rule)
        .withColumn("outcomes", array(*horizon_ratios))
        .where(col("previous_side").isNotNull())
        .select("direction", inline("outcomes"))
        .where(col("ratio").isNotNull())
    )
    group_keys = ["direction", "horizon"]
    averages = observations.groupBy(*group_keys).agg(
        count("*").alias("cases"),
        avg("ratio").alias("mean_ratio"),
        avg((col("ratio") > 1).cast("int")).alias("up_share"),
    )
    return averages.join(
        compute_exact_medians(observations, group_keys, "ratio"), group_keys
    ).select(
        *group_keys,
        "cases",
        "mean_ratio",
        col("median").alias("median_ratio"),
        "up_share",
    )
