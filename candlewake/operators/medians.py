"""Exact medians for groups of any size.

Spark's built-in `median` collects a group's values in a single buffer. This module uses quantile sketches
to narrow each group to the values around its median, until few enough remain to sort.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    min_by,
    percentile_approx,
    raise_error,
    try_divide,
    when,
)

from candlewake.operators.joins import skew_join
from candlewake.session import materialize


def compute_exact_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    accuracy: int = 1000,
    max_sort_rows: int = 1_000_000,
) -> DataFrame:
    """Return `group_cols` and `median`, averaging the two middle values for even-sized groups.

    `df` is scanned several times and must not contain nulls. Each pass shrinks a group's candidate range
    by a factor of `accuracy` / 6.
    """
    df = df.select(*group_cols, col(value_col).alias("x"))
    x = col("x")
    low = col("low")
    high = col("high")
    quantiles = expr(
        "array("
        + ", ".join(f"{step / accuracy}D" for step in range(accuracy + 1))
        + ")"
    )
    sketches = df.groupBy(*group_cols).agg(
        count("*").alias("total"),
        lit(0).alias("skipped"),
        count("*").alias("inside"),
        percentile_approx(x, quantiles, accuracy).alias("ladder"),
        F.min(x).alias("low"),
        F.max(x).alias("high"),
    )
    bounds = _narrow_median_bounds(sketches, group_cols, accuracy)
    while not bounds.where(col("inside") * 6 / accuracy > max_sort_rows).isEmpty():
        # Values equal to a bound are not sketched, so a value that fills half the group cannot stall convergence.
        in_range = (x > low) & (x < high)
        sketches = skew_join(df, bounds, group_cols).groupBy(
            *group_cols, "total", "low", "high"
        )
        sketches = sketches.agg(
            count_if(x <= low).alias("skipped"),
            count_if(in_range).alias("inside"),
            percentile_approx(when(in_range, x), quantiles, accuracy).alias("ladder"),
        )
        bounds = _narrow_median_bounds(sketches, group_cols, accuracy)
    return _select_median(skew_join(df, bounds, group_cols), group_cols)


def _narrow_median_bounds(
    sketches: DataFrame, group_cols: Sequence[str], accuracy: int
) -> DataFrame:
    """Tighten `low` and `high` to approximate quantiles that are guaranteed to bracket the median."""
    median_rank = (col("total") + 1) / 2 - col("skipped")
    quantiles_per_row = try_divide(lit(accuracy), col("inside"))
    # Allow one quantile step for sketch error and another as a safety margin.
    low_index = least(
        floor((floor(median_rank) - 1) * quantiles_per_row) - 2, lit(accuracy)
    )
    high_index = greatest(ceil((ceil(median_rank) + 1) * quantiles_per_row) + 2, lit(0))
    low = coalesce(get("ladder", low_index.try_cast("int")), "low")
    high = coalesce(get("ladder", high_index.try_cast("int")), "high")
    return materialize(
        sketches.select(
            *group_cols, "total", "inside", low.alias("low"), high.alias("high")
        )
    )


def _select_median(df_with_bounds: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    # Values below the lower bound are grouped as null, which sorts first and so counts towards every rank.
    candidates = df_with_bounds.where(col("x") <= col("high")).groupBy(
        *group_cols, "total", when(col("x") >= col("low"), col("x")).alias("x")
    )
    ranked = candidates.count().withColumn(
        "rank", F.sum("count").over(Window.partitionBy(*group_cols).orderBy("x"))
    )
    median_rank = (col("total") + 1) / 2
    rank = col("rank")
    lower, upper = (
        min_by("x", when(rank >= round_fn(median_rank), rank))
        for round_fn in (floor, ceil)
    )
    # Ranks are exact, so a sketch that exceeds its error bound raises instead of giving a wrong median.
    median = coalesce(
        (lower + upper) / 2, raise_error("the median lies outside its sketched range")
    )
    return ranked.groupBy(*group_cols).agg(median.alias("median"))
