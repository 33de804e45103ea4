"""Aggregate the cleaned series into legs: runs of rows where the moving averages keep their relative order.

Every signal is the first row of a leg, so trades, trends and distances between signals can be computed
from the legs alone, with about 50 times fewer rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by

from candlewake.operators.segments import SegmentedSeries
from candlewake.operators.signals import (
    DEFAULT_RULE,
    Crossover,
    crossed_down,
    crossed_up,
    label_direction,
    compute_segmented_signals,
)
from candlewake.session import materialize


def split_legs(
    bars: DataFrame, rule: Crossover = DEFAULT_RULE
) -> tuple[SegmentedSeries, DataFrame]:
    """Return the segmented series and its legs. A run that crosses a segment boundary yields one leg per segment.

    `ts, c, sma_s, sma_l, side, direction` come from a leg's first row, and `turns` indicates whether
    the side changed on that row. `rows, end_ts, end_close, lowest_close` are aggregated over the leg.
    """
    series, signals = compute_segmented_signals(bars, rule)
    side = col("side")
    previous_side = col("previous_side")
    side_changed = ~side.eqNullSafe(previous_side)
    cumulative_window = series.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    legs = series.group_within_segments(
        signals.withColumn("leg", count_if(side_changed).over(cumulative_window)), "leg"
    ).agg(
        *[
            min_by(name, "ts").alias(name)
            for name in ("ts", "c", "sma_s", "sma_l", "side", "previous_side")
        ],
        count("*").alias("rows"),
        F.max("ts").alias("end_ts"),
        max_by("c", "ts").alias("end_close"),
        F.min("c").alias("lowest_close"),
    )
    direction = label_direction(
        crossed_up(side, previous_side), crossed_down(side, previous_side)
    )
    legs = legs.withColumns({"turns": side_changed, "direction": direction})
    # Materialize because propagating values across segment boundaries scans the legs a second time.
    return series, materialize(legs) if series.is_cut else legs
