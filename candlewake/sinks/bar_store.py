"""The typed bar store."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lead,
    lit,
    row_number,
    struct,
    to_json,
    unix_date,
    xxhash64,
    year,
    zeroifnull,
)

from candlewake import schemas
from candlewake.operators.joins import skew_join
from candlewake.operators.ranking import add_global_row_number
from candlewake.operators.series import replace_nan_with_null
from candlewake.operators.spreading import repartition_by_key, repartition_by_range
from candlewake.operators.universe import filter_to_symbols
from candlewake.session import Scratch
from candlewake.sinks.versioned_table import ANY, Progress, Snapshot, VersionedTable

# Columns that identify a bar in the output of `BarStore.arrange`.
CLUSTERING_KEY = ("month", "symbol", "ts")

_SCHEMA = (
    f"{schemas.BARS_SCHEMA}, payload_id bigint, pos int, sole boolean, versions bigint"
)
# Progress keys: an upper bound on the stored `seq`, and the table version for which it is valid.
_LAST_SEQ = "last seq"
_LAST_SEQ_VERSION = "last seq version"
# A month with at least this many directories is compacted into one when it next receives a bar.
_MAX_MONTH_FOLDERS = 4


class BarStore(VersionedTable):
    """A table of all bar series, partitioned by month and sorted by symbol.

    `seq` is a bar's arrival order; jobs assign new bars a higher `seq` than all stored ones. Bars from the feed
    also have a `payload_id` and a position `pos` within that payload. `sole` is true if a bar is known to be
    unique by symbol and timestamp, false on all rows of a known duplicate key, and null if unchecked.
    Compaction populates `versions`.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(
            spark,
            location,
            _SCHEMA,
            ["symbol"],
            zeroifnull(year("ts") * 100 + F.month("ts")),
        )

    @classmethod
    def create(cls, spark: SparkSession, location: str, bars: DataFrame) -> "BarStore":
        """Create a store containing `bars` unchanged. Fails if a store already exists at `location`."""
        store = cls(spark, location)
        store.overwrite(Snapshot(), bars)
        return store

    def bars(self) -> DataFrame:
        """Return the current bars for consumers, without metadata columns and with NaN replaced by null."""
        return replace_nan_with_null(self.read()).select(*schemas.BAR_COLUMNS)

    def arrange(self, bars: DataFrame, row_count: int) -> DataFrame:
        """Add `month` and range-partition by `CLUSTERING_KEY`, so grouping by it and writing share one shuffle."""
        return repartition_by_range(
            bars.withColumn("month", self._partition), row_count, *CLUSTERING_KEY
        )

    @contextmanager
    def arriving(
        self, base: Snapshot, bars: DataFrame, order: Sequence[str]
    ) -> Iterator[tuple[DataFrame, Progress]]:
        """Yield `bars` numbered by `order`, starting above the stored `seq`, and the progress to commit with them.

        The bars are marked `sole`, so the caller must store only one bar for each of their (symbol, ts) keys.
        """
        if base.progress.get(_LAST_SEQ_VERSION) == base.version:
            last_seq = base.progress[_LAST_SEQ]
        else:
            last_seq = self.read(base).agg(F.max("seq")).first()[0] or 0
        with Scratch(self.spark) as scratch:
            numbered_df, row_count = add_global_row_number(
                bars, order, "seq", scratch, first=last_seq + 1
            )
            progress = {
                _LAST_SEQ: last_seq + row_count,
                _LAST_SEQ_VERSION: base.version + 1,
            }
            yield numbered_df.withColumn("sole", lit(True)), progress

    def upsert(
        self,
        base: Snapshot,
        bars: DataFrame,
        order: Sequence[str] = ("payload_id", "pos"),
        progress: Progress | None = None,
    ) -> Snapshot:
        """Upsert `bars` in arrival `order`, leaving one row per timestamp for each incoming symbol.

        A month is rewritten if any of its bars may be superseded, and only those bars are shuffled. In other
        months, new bars are appended. An adopted table needs a one-time full shuffle to partition it.
        """
        with self.arriving(base, bars, order) as (incoming_df, seq_progress), Scratch(
            self.spark
        ) as scratch:
            day_bounds = F.min(_day_number()).alias("first_day"), F.max(
                _day_number()
            ).alias("last_day")
            update_ranges = scratch.join_side(
                incoming_df.groupBy("symbol").agg(*day_bounds)
            )
            if ANY in base.folders.values():
                output_df, months = (
                    self._merge(
                        _with_update_ranges(self.read(base), update_ranges), incoming_df
                    ),
                    None,
                )
            else:
                output_df, months = self._revise(base, incoming_df, update_ranges)
            return self.overwrite(
                base,
                output_df,
                {**seq_progress, **(progress or {})},
                months,
                arranged=True,
            )

    def replace_series(
        self, base: Snapshot, bars: DataFrame, symbols: DataFrame
    ) -> Snapshot:
        """Replace all rows of `symbols` with `bars`, which must be unique by (symbol, ts) with a per-series `seq`."""
        with self.arriving(
            base, bars.select("seq", *schemas.BAR_COLUMNS), ["symbol", "seq"]
        ) as (incoming_df, seq_progress):
            return self.replace(base, incoming_df, symbols, seq_progress)

    def row_counts(self, before: Snapshot, after: Snapshot) -> DataFrame:
        """Return row counts as `symbol, before, after`. Data shared by both snapshots is read only once."""
        common_df = self._scan(set(before.folders) & set(after.folders)).withColumn(
            "change", lit(0)
        )
        counts = count_if(col("change") <= 0).alias("before"), count_if(
            col("change") >= 0
        ).alias("after")
        return (
            self._differences(before, after)
            .unionByName(common_df)
            .groupBy("symbol")
            .agg(*counts)
        )

    def changed_symbols(self, before: Snapshot, after: Snapshot) -> DataFrame:
        """Return the symbols whose bars differ between two snapshots, ignoring rows rewritten unchanged."""
        bar_hash = xxhash64(
            to_json(struct(col("ts").cast("string"), *schemas.OHLCV))
        ).cast("decimal(20, 0)")
        delta_aggs = F.sum("change").alias("rows"), F.sum(
            bar_hash * col("change")
        ).alias("hashes")
        deltas = (
            replace_nan_with_null(self._differences(before, after))
            .groupBy("symbol")
            .agg(*delta_aggs)
        )
        return deltas.where("rows <> 0 OR hashes <> 0").select("symbol")

    def _revise(
        self, base: Snapshot, incoming_df: DataFrame, update_ranges: DataFrame
    ) -> tuple[DataFrame, set[str]]:
        """Return the rows to write and the months to overwrite for an upsert into a partitioned store."""
        unchecked_months = self.partitions_of(
            filter_to_symbols(self.read(base).where("sole IS NULL"), update_ranges)
        )
        months = self._months_to_rewrite(
            base, self.partitions_of(incoming_df), update_ranges
        )
        months |= self._months_with_repeats(
            base, update_ranges, unchecked_months - months
        )
        may_be_duplicate = self._partition.cast("string").isin(
            *unchecked_months
        ) | ~col("sole")
        needs_merge = col("merged") & (may_be_duplicate | _in_update_range())

        merged_df = self._merge(
            _with_update_ranges(self.read(base, months), update_ranges).where(
                needs_merge
            ),
            incoming_df,
        )
        # Read each month separately so it is split across all cores, reducing the data each write task must sort.
        stored_df = reduce(
            DataFrame.union,
            (self.read(base, {month}) for month in sorted(months)),
            self._no_rows,
        )
        unchanged_df = (
            _with_update_ranges(stored_df, update_ranges)
            .where(~needs_merge)
            .select(*merged_df.columns)
        )
        return merged_df.union(unchanged_df), months

    def _merge(self, stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Return the latest version of each bar flagged `merged`, plus all other rows, partitioned for writing.

        `stored_df` must contain either all versions of a bar or none, so that `sole` can be computed for every row.
        """
        columns = self._no_rows.columns
        combined_df = stored_df.unionByName(
            incoming_df.withColumn("merged", lit(True)), allowMissingColumns=True
        )
        clustered_df = self.arrange(
            combined_df.select(*columns, "merged").drop("sole"), combined_df.count()
        )
        newest_first = Window.partitionBy(*CLUSTERING_KEY).orderBy(desc("seq"))
        version_flags = {
            "newest": row_number().over(newest_first) == 1,
            "oldest": lead("month").over(newest_first).isNull(),
        }
        deduplicated_df = clustered_df.withColumns(version_flags).where(
            col("newest") | ~col("merged")
        )
        return deduplicated_df.withColumn(
            "sole", col("merged") | (col("newest") & col("oldest"))
        ).select(*columns)

    def _differences(self, before: Snapshot, after: Snapshot) -> DataFrame:
        """Return rows from removed directories with `change` = -1, and from added directories with `change` = 1."""
        old_folders = set(before.folders)
        new_folders = set(after.folders)
        removed_df = self._scan(old_folders - new_folders).withColumn("change", lit(-1))
        return removed_df.unionByName(
            self._scan(new_folders - old_folders).withColumn("change", lit(1))
        )

    def _months_to_rewrite(
        self, base: Snapshot, incoming_months: set[str], update_ranges: DataFrame
    ) -> set[str]:
        """Return the fragmented or overlapping `incoming_months`, plus months with known duplicates to merge."""
        overlapping_df = _with_update_ranges(
            self.read(base, incoming_months), update_ranges
        ).where(_in_update_range())
        duplicates_df = filter_to_symbols(
            self.read(base).where("sole = false"), update_ranges
        )
        fragmented_months = {
            month
            for month in incoming_months
            if len(base.folders_of({month})) >= _MAX_MONTH_FOLDERS
        }
        return fragmented_months | self.partitions_of(
            overlapping_df.select("ts").union(duplicates_df.select("ts"))
        )

    def _months_with_repeats(
        self, base: Snapshot, symbols: DataFrame, candidate_months: set[str]
    ) -> set[str]:
        """Return the `candidate_months` in which any of `symbols` has a duplicate timestamp."""
        if not candidate_months:
            return set()
        stored_df = self.read(base, candidate_months)
        keys_df = repartition_by_key(
            filter_to_symbols(stored_df, symbols).select("symbol", "ts"),
            stored_df.count(),
            "symbol",
            "ts",
        )
        return self.partitions_of(
            keys_df.groupBy("symbol", "ts").count().where(col("count") > 1)
        )


def _day_number() -> Column:
    """Return a bar's date as days since the epoch. Null timestamps sort before all dates."""
    return coalesce(unix_date(col("ts").cast("date")), lit(-(2**31)))


def _with_update_ranges(bars: DataFrame, update_ranges: DataFrame) -> DataFrame:
    """Add the `first_day` and `last_day` of each symbol's incoming bars, and `merged`, true if it has any."""
    return skew_join(bars, update_ranges, ["symbol"], "left").withColumn(
        "merged", col("first_day").isNotNull()
    )


def _in_update_range() -> Column:
    return _day_number().between(col("first_day"), col("last_day"))
