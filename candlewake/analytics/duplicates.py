"""Detect instruments stored under multiple symbols because of aliases or successive renames."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, row_number

from candlewake.functions.numbers import is_finite
from candlewake.operators.components import connect
from candlewake.operators.joins import skew_join
from candlewake.operators.series import filter_timestamped_bars
from candlewake.operators.universe import filter_to_symbols
from candlewake.schemas import OHLCV
from candlewake.session import create_empty_df, materialize

_BAR_COLUMNS = ["ts", *OHLCV]
_PIVOT_GROWTH = 4


def find_duplicate_series_groups(
    bars: DataFrame, min_shared_timestamps: int = 10
) -> DataFrame:
    """Find connected components of symbols linked by identical bars at `min_shared_timestamps` or more timestamps.

    The result is exact but avoids an all-pairs join of the symbols that share a bar. Each iteration
    joins them to a few pivot symbols, then prunes rows that can no longer merge two groups, so even a
    thousand copies of one series merge in the first iteration. Only unresolved candidates carry over
    to the next iteration, which uses more pivots.
    """
    # Bars with no high-low range, such as those of a halted stock, cannot identify an instrument.
    eligible_bars = filter_timestamped_bars(bars).where(col("h") > col("l"))
    for name in OHLCV:
        eligible_bars = eligible_bars.where(is_finite(name))

    groups = create_empty_df(bars.sparkSession, "child string, parent string")
    candidates = _unresolved_candidates(
        eligible_bars.select("symbol", *_BAR_COLUMNS), groups, min_shared_timestamps
    )
    num_pivots = _PIVOT_GROWTH
    while (
        max_symbols_per_bar := candidates.groupBy(*_BAR_COLUMNS)
        .count()
        .agg(F.max("count"))
        .first()[0]
    ):
        groups = connect(
            groups.unionByName(
                _find_pivot_edges(candidates, num_pivots, min_shared_timestamps)
            )
        )
        if max_symbols_per_bar <= num_pivots + 1:
            break
        candidates = _unresolved_candidates(
            candidates.drop("group"), groups, min_shared_timestamps
        )
        num_pivots *= _PIVOT_GROWTH

    sizes = groups.groupBy("parent").agg((count("*") + 1).alias("group_size"))
    members = skew_join(groups, sizes, ["parent"]).unionByName(
        sizes.withColumn("child", col("parent"))
    )
    return members.select(
        col("child").alias("symbol"), col("parent").alias("group_symbol"), "group_size"
    )


def _unresolved_candidates(
    bars: DataFrame, groups: DataFrame, min_shared_timestamps: int
) -> DataFrame:
    """Return bars shared across groups, limited to symbols with enough of them to form an edge."""
    labelled = skew_join(
        bars, groups.withColumnRenamed("child", "symbol"), ["symbol"], "left"
    )
    labelled = labelled.select(
        *bars.columns, coalesce("parent", "symbol").alias("group")
    )
    cross_group_bars = (
        labelled.groupBy(*_BAR_COLUMNS)
        .agg((F.min("group") != F.max("group")).alias("spans"))
        .where("spans")
    )
    candidates = materialize(
        skew_join(
            labelled, materialize(cross_group_bars), _BAR_COLUMNS, "left_semi"
        ).distinct()
    )
    timestamp_counts = candidates.groupBy("symbol").agg(
        count_distinct("ts").alias("times")
    )
    return materialize(
        filter_to_symbols(
            candidates, timestamp_counts.where(col("times") >= min_shared_timestamps)
        )
    )


def _find_pivot_edges(
    candidates: DataFrame, num_pivots: int, min_shared_timestamps: int
) -> DataFrame:
    """Find edges by pairing each bar's first `num_pivots` symbols with those that sort after them."""
    symbol_rank = row_number().over(Window.partitionBy(*_BAR_COLUMNS).orderBy("symbol"))
    pivots = candidates.withColumn("place", symbol_rank).where(
        col("place") <= num_pivots
    )
    pivots = pivots.select(
        *_BAR_COLUMNS, col("symbol").alias("parent"), col("group").alias("parent_group")
    )
    return (
        skew_join(candidates, pivots, _BAR_COLUMNS)
        .where((col("parent") < col("symbol")) & (col("parent_group") != col("group")))
        .groupBy(col("symbol").alias("child"), "parent")
        .agg(count_distinct("ts").alias("times"))
        .where(col("times") >= min_shared_timestamps)
        .drop("times")
    )
