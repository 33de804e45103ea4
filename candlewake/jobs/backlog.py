"""Catch-up processing for a backlog of update runs. Each run consists of the payloads for one `batch_id`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    count,
    count_if,
    lag,
    lit,
    when,
    zeroifnull,
)

from candlewake.jobs.update import check_tracked_payloads
from candlewake.operators.joins import skew_join
from candlewake.operators.spreading import repartition_by_range
from candlewake.operators.universe import distinct_symbols, filter_to_symbols
from candlewake.session import Scratch, materialize
from candlewake.sinks.bar_store import BarStore
from candlewake.sinks.versioned_table import VersionedTable
from candlewake.sources.payloads import decode_candles

_JOB_NAME = "update_backlog"
_RUN_KEY = ["batch_id", "symbol"]
_REPORT_SCHEMA = (
    "batch_id bigint, symbol string, failed boolean, added bigint, kept bigint"
)


class UpdateBacklog:
    """Applies runs in ascending order, producing the same bars and reports as applying them one at a time.

    Consecutive runs are merged in one pass, so a month's backlog rewrites each series once rather than
    thirty times. The last completed run ID is committed atomically with the bars. Reports are keyed by run
    and written just before that commit, so an interruption at any point cannot lose a run or report it twice.
    """

    def __init__(self, store: BarStore, report_location: str) -> None:
        self._store = store
        self._reports = VersionedTable(
            store.spark, report_location, _REPORT_SCHEMA, ["batch_id"], col("batch_id")
        )

    def last_finished_run(self) -> int | None:
        return self._store.snapshot().progress.get(_JOB_NAME)

    def reports(self) -> DataFrame:
        """Return `batch_id, symbol, failed, added, kept` for every completed run."""
        return self._reports.read().where(
            col("batch_id") <= lit(self.last_finished_run())
        )

    def catch_up(
        self, symbols: DataFrame, payloads: DataFrame, max_runs: int | None = None
    ) -> None:
        """Apply all runs after the last completed one, up to `max_runs` if given."""
        snapshot = self._store.snapshot()
        if _JOB_NAME in snapshot.progress:
            payloads = payloads.where(col("batch_id") > snapshot.progress[_JOB_NAME])
        pending_runs = payloads.select("batch_id").distinct()
        if max_runs is not None:
            pending_runs = pending_runs.orderBy("batch_id").limit(max_runs)
        last_run = pending_runs.agg(F.max("batch_id")).first()[0]
        if last_run is None:
            return

        checked = check_tracked_payloads(
            symbols, payloads.where(col("batch_id") <= last_run)
        )
        runs = checked.groupBy(*_RUN_KEY).agg(
            bool_or(col("reason").isNotNull()).alias("failed")
        )
        accepted = skew_join(
            checked, materialize(runs.where("failed")), _RUN_KEY, "left_anti"
        )
        new_bars = materialize(decode_candles(accepted))

        with Scratch(self._store.spark) as scratch:
            reports = _build_run_reports(
                runs, self._store.read(snapshot), new_bars, scratch
            )
            self._reports.overwrite(
                self._reports.snapshot(),
                reports,
                partitions=self._reports.partitions_of(checked),
            )
        self._store.upsert(
            snapshot,
            new_bars,
            order=("batch_id", "payload_id", "pos"),
            progress={_JOB_NAME: last_run},
        )


def _build_run_reports(
    runs: DataFrame, stored_bars: DataFrame, new_bars: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute per-run row counts by attributing each timestamp to the run in which it first appears.

    A run only adds previously unseen timestamps. A symbol's first run with any bars also deduplicates
    its stored rows. A null `batch_id` marks rows that were already in the store.
    """
    bar_keys = filter_to_symbols(
        stored_bars, scratch.join_side(distinct_symbols(runs))
    ).select("symbol", "ts")
    bar_keys = bar_keys.unionByName(
        new_bars.select("symbol", "ts", "batch_id"), allowMissingColumns=True
    )
    bar_keys = repartition_by_range(
        bar_keys, stored_bars.count() + new_bars.count(), "symbol", "ts"
    )
    key_stats = bar_keys.groupBy("symbol", "ts").agg(
        count_if(col("batch_id").isNull()).alias("stored_copies"),
        F.min("batch_id").alias("first_sent"),
    )
    first_seen_batch = when(col("stored_copies") == 0, col("first_sent"))
    batch_stats = key_stats.groupBy("symbol", first_seen_batch.alias("batch_id")).agg(
        count("*").alias("times"),
        F.sum("stored_copies").alias("stored_rows"),
        F.min("first_sent").alias("first_sent"),
    )

    by_symbol = Window.partitionBy("symbol")
    cumulative = by_symbol.orderBy(asc_nulls_first("batch_id"))
    is_rewritten = col("batch_id") >= F.min("first_sent").over(by_symbol)
    row_count = when(is_rewritten, F.sum("times").over(cumulative)).otherwise(
        F.sum("stored_rows").over(by_symbol)
    )
    succeeded = ~col("failed")
    return (
        runs.join(batch_stats, _RUN_KEY, "full")
        .withColumn("kept", zeroifnull(row_count))
        .withColumn("added", col("kept") - lag("kept", 1, 0).over(cumulative))
        .where(col("batch_id").isNotNull())
        .select(
            *_RUN_KEY,
            "failed",
            *[when(succeeded, col(name)).alias(name) for name in ("added", "kept")]
        )
    )
