"""Skew-resistant ordered windows over series of any length.

`Window.partitionBy("symbol")` processes a whole series in one task, and a busy intraday symbol can
account for a third of the table. `SegmentedSeries` splits long series into segments of similar size,
which run in parallel and produce exactly the same results as the unsegmented window:

* bounded lookbacks read overlap rows copied from the previous segment (`reach`);
* running aggregates start from a carry-over value, computed from one summary row per earlier segment.

Segment boundaries come from a small hash-based sample of the rows. They affect only partitioning,
never the results, and are deterministic across task retries. If no series needs splitting, the plan
is a regular window.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    desc,
    get,
    greatest,
    lag,
    lead,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from candlewake.operators.joins import skew_join
from candlewake.operators.ranking import add_global_row_number
from candlewake.operators.spreading import repartition_by_key
from candlewake.session import Scratch

SEGMENT_ROWS_SETTING = "spark.candlewake.segmentRows"
DEFAULT_SEGMENT_ROWS = 50_000

# Segment size grows to stay within this many boundaries, which bounds every broadcast in this module.
MAX_CUTS = 65_536

# Segment index, counted from the end of the series: 0 is the last segment, or all of an unsegmented series.
SEGMENT = "_segment"

_SAMPLES_PER_SEGMENT = 500
# A series' samples are ranked in a single task only if they would fit in this many segments.
_MAX_SAMPLE_SEGMENTS = 20


def segment_rows(spark: SparkSession) -> int:
    """Return the target number of rows per segment. Longer series are split."""
    return int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))


class SegmentedSeries:
    """Rows from multiple series, assigned to segments for parallel window computation.

    `order` must be unique within `key`. Compute over `self.window` on `self.rows`, looking back at
    most `reach` rows, then drop the overlap rows with `own_rows`. `estimated_rows` is derived from
    the sample and determines the number of partitions for a large table.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[str], order: Sequence[str], reach: int = 0
    ) -> None:
        self.key = list(key)
        self.order = list(order)
        self.window = Window.partitionBy(*key, SEGMENT).orderBy(*order)
        boundaries, max_boundaries, self.estimated_rows = self._choose_cuts(rows, reach)
        self.is_cut = max_boundaries > 0
        if self.is_cut:
            rows = self._assign_segments(rows, boundaries, max_boundaries)
        else:
            rows = rows.withColumns({"_copy": lit(0), SEGMENT: lit(0)})
        # Omit a constant SEGMENT: Spark drops constants from window partition keys and would then shuffle again.
        self.task_key = [*key, SEGMENT] if self.is_cut else self.key
        self.rows = repartition_by_key(rows, self.estimated_rows, *self.task_key)

    def own_rows(self, rows: DataFrame) -> DataFrame:
        """Drop the overlap rows that were copied in for lookback."""
        return rows.where(col("_copy") == 0)

    def finish(self, rows: DataFrame) -> DataFrame:
        """Drop the overlap rows and the internal segment columns."""
        return self.own_rows(rows).drop(SEGMENT, "_copy")

    def is_last_row(self) -> Column:
        """Return a condition that is true for the last row of each series, across all of its segments."""
        return (col(SEGMENT) == 0) & lead(lit(1)).over(self.window).isNull()

    def with_earlier_max(self, rows: DataFrame, **exprs: Column) -> DataFrame:
        """Add the maximum of each expression over all preceding rows of the series, or null if there are none."""
        return self._with_earlier(rows, exprs, F.max, greatest)

    def with_earlier_sum(self, rows: DataFrame, **exprs: Column) -> DataFrame:
        """Add the sum of each expression over all preceding rows of the series, or 0 if there are none."""
        return self._with_earlier(
            rows, exprs, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
        )

    def group_within_segments(self, rows: DataFrame, *columns: str) -> GroupedData:
        """Group each segment's non-overlap rows without a shuffle. The result keeps the same segmentation."""
        return self.own_rows(rows).groupBy(*self.key, SEGMENT, "_copy", *columns)

    def join_per_segment(self, rows: DataFrame, segment_values: DataFrame) -> DataFrame:
        """Left join `segment_values`, which has at most one row for each segment that follows a boundary."""
        return skew_join(rows, broadcast(segment_values), [*self.key, SEGMENT], "left")

    def _with_earlier(
        self,
        rows: DataFrame,
        exprs: dict[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        rows = self.own_rows(rows)
        carry_cols = {name: f"_carried_{name}" for name in exprs}
        preceding_window = self.window.rowsBetween(Window.unboundedPreceding, -1)
        partials = rows.withColumns(
            {
                name: aggregate(expr).over(preceding_window)
                for name, expr in exprs.items()
            }
        )
        if self.is_cut:
            cumulative_window = Window.partitionBy(*self.key).orderBy(desc(SEGMENT))
            carry_values = (
                rows.where(col(SEGMENT) > 0)
                .groupBy(*self.key, SEGMENT)
                .agg(
                    *[
                        aggregate(expr).alias(carry_cols[name])
                        for name, expr in exprs.items()
                    ]
                )
                .withColumns(
                    {
                        name: aggregate(col(name)).over(cumulative_window)
                        for name in carry_cols.values()
                    }
                )
                .withColumn(SEGMENT, col(SEGMENT) - 1)
            )
            partials = self.join_per_segment(partials, carry_values)
        else:
            partials = partials.withColumns(
                dict.fromkeys(carry_cols.values(), lit(None))
            )
        totals = {name: combine(col(name), col(carry_cols[name])) for name in exprs}
        return partials.withColumns(totals).drop(*carry_cols.values())

    def _choose_cuts(
        self, rows: DataFrame, reach: int
    ) -> tuple[DataFrame | None, int, int]:
        """Return each long series' boundaries (latest first), their maximum count, and the estimated total rows."""
        spark = rows.sparkSession
        segment_size = segment_rows(spark)
        # The overlap spans `reach` samples. Ten times as many samples per segment keeps the overhead near 10%.
        samples_per_segment = max(
            reach, min(segment_size, max(_SAMPLES_PER_SEGMENT, 10 * reach))
        )
        stride = max(1, segment_size // samples_per_segment)

        row_hash = xxhash64(*self.key, *self.order)
        hashed = rows.select(
            *self.key, struct(*self.order).alias("at"), row_hash.alias("hash")
        )
        samples = hashed.where(col("hash") % stride == 0).persist()
        try:
            total, max_per_key = (
                samples.groupBy(*self.key)
                .count()
                .agg(F.sum("count"), F.max("count"))
                .first()
            )
            if not total or max_per_key <= samples_per_segment:
                return None, 0, (total or 0) * stride
            downsample_factor = math.ceil(total / (samples_per_segment * MAX_CUTS))
            subsample = samples.where(col("hash") % (stride * downsample_factor) == 0)
            with Scratch(spark) as scratch:
                ranked = self._rank(
                    subsample,
                    max_per_key / downsample_factor
                    > _MAX_SAMPLE_SEGMENTS * segment_size,
                    scratch,
                )
                boundaries = self._cuts_at(ranked, samples_per_segment, reach)
                # Collect to the driver so that plans which reuse the segments do not repeat the sampling.
                collected = boundaries.toArrow()
        finally:
            samples.unpersist()
        return (
            spark.createDataFrame(collected, boundaries.schema),
            max(map(len, collected["_cuts"]), default=0),
            total * stride,
        )

    def _rank(
        self, samples: DataFrame, use_global_rank: bool, scratch: Scratch
    ) -> DataFrame:
        """Add `passed`, the zero-based rank of each sample within its series."""
        if not use_global_rank:
            return samples.withColumn(
                "passed",
                row_number().over(Window.partitionBy(*self.key).orderBy("at")) - 1,
            )
        ranked, _ = add_global_row_number(samples, [*self.key, "at"], "_rank", scratch)
        min_ranks = ranked.groupBy(*self.key).agg(F.min("_rank").alias("_first"))
        return skew_join(ranked, min_ranks, self.key).withColumn(
            "passed", col("_rank") - col("_first")
        )

    def _cuts_at(
        self, samples: DataFrame, samples_per_segment: int, reach: int
    ) -> DataFrame:
        """Select boundaries and their overlap starts. An overlap of `reach` samples covers at least as many rows."""
        is_boundary = col("passed") % samples_per_segment == 0
        is_overlap_start = (col("passed") + reach) % samples_per_segment == 0
        overlap_start = lag("at", min(reach, 1)).over(
            Window.partitionBy(*self.key).orderBy("at")
        )
        return (
            samples.where(is_boundary | is_overlap_start)
            .withColumn("copy_from", overlap_start)
            .where(is_boundary & (col("passed") > 0))
            .groupBy(*self.key)
            .agg(
                sort_array(collect_list(struct("at", "copy_from")), asc=False).alias(
                    "_cuts"
                )
            )
        )

    def _assign_segments(
        self, rows: DataFrame, boundaries: DataFrame, max_boundaries: int
    ) -> DataFrame:
        sort_key = struct(*self.order)
        segment_index = col("_later_cuts")
        indexed = skew_join(rows, broadcast(boundaries), self.key, "left").withColumn(
            "_later_cuts", lit(0)
        )
        # Binary search for the segment index (the number of boundaries after the row), one projection per bit.
        for bit in reversed(range(max_boundaries.bit_length())):
            is_later = get("_cuts", segment_index + (2**bit - 1))["at"] > sort_key
            indexed = indexed.withColumn(
                "_later_cuts", segment_index + when(is_later, 2**bit).otherwise(0)
            )

        in_overlap = get("_cuts", segment_index - 1)["copy_from"] <= sort_key
        segments = when(in_overlap, array(segment_index, segment_index - 1)).otherwise(
            array(segment_index)
        )
        return indexed.select(
            *rows.columns, posexplode_outer(segments).alias("_copy", SEGMENT)
        )


def with_row_number(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a row number within each series, starting at 1."""
    series = SegmentedSeries(rows, key, order)
    numbered = series.with_earlier_sum(series.rows, **{output_col: lit(1)})
    return series.finish(numbered).withColumn(output_col, col(output_col) + 1)
