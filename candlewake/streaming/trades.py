"""Streaming aggregations over individual trades."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit
from pyspark.sql.streaming import DataStreamWriter

from candlewake import schemas
from candlewake.functions.times import period_start, to_epoch_seconds
from candlewake.operators.resample import (
    as_partial_bars,
    merge_partial_bars,
    filter_priced_ticks,
)
from candlewake.session import materialized
from candlewake.sinks.versioned_table import Progress, Snapshot, VersionedTable
from candlewake.streaming.micro_batches import (
    NUM_BUCKETS,
    append_idempotent,
    hash_bucket,
    foreach_batch_idempotent,
)

_PARTITION_SECONDS = 6 * 60 * 60


class LiveBars:
    """A table of bars aggregated incrementally from a stream of trades.

    A bar is visible from its first trade and is updated as more arrive, so no later trade is needed to
    flush the final bars. Lateness depends only on a trade's own event time and arrival time, not on
    micro-batch boundaries.
    """

    _KEY = ["feed_symbol", "ts"]
    _PLACE = "struct<ts timestamp_ntz, tick_id bigint>"
    _SCHEMA = (
        f"feed_symbol string, ts timestamp_ntz, {schemas.OHLCV_FIELDS}, trades bigint, "
        f"first_tick {_PLACE}, last_tick {_PLACE}"
    )

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        resolution: str = "1",
        max_delay: timedelta = timedelta(minutes=10),
    ) -> None:
        self._resolution = resolution
        self._max_delay = max_delay
        self._bars = VersionedTable(
            spark, f"{location}/bars", self._SCHEMA, self._KEY, _time_partition()
        )
        self._seen = _SeenTicks(spark, f"{location}/seen")
        self._late = VersionedTable(
            spark, f"{location}/late_ticks", schemas.TICKS_SCHEMA, ["tick_id"]
        )

    def read(self) -> DataFrame:
        return self._bars.read().drop("first_tick", "last_tick")

    def late_ticks(self) -> DataFrame:
        """Return the trades excluded for arriving more than `max_delay` after their event time."""
        return self._late.read()

    def follow(self, ticks: DataFrame) -> DataStreamWriter:
        """Return a writer that routes every valid trade to the bars or the late ticks, however late its file is."""
        return self._seen.first_deliveries(filter_priced_ticks(ticks), self._add_ticks)

    def _add_ticks(self, ticks: DataFrame, progress: Progress) -> None:
        is_late = col("received_at") > col("ts") + lit(self._max_delay)
        append_idempotent(self._late, ticks.where(is_late), progress)
        if not (snapshot := self._bars.snapshot()).has_applied(progress):
            partial_bars = as_partial_bars(ticks.where(~is_late), self._resolution)
            partitions = self._bars.partitions_of(partial_bars)
            merged_bars = merge_partial_bars(
                self._bars.read(snapshot, partitions).unionByName(partial_bars)
            )
            self._bars.overwrite(snapshot, merged_bars, progress, partitions)


class FeedSessions:
    """A table of trading sessions per symbol, split by inactivity gaps longer than `gap_minutes`.

    Late trades are always included and can merge two existing sessions.
    """

    _SCHEMA = "feed_symbol string, start_ts timestamp_ntz, end_ts timestamp_ntz, trades bigint"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        gap_minutes: int = 30,
        buckets: int = NUM_BUCKETS,
    ) -> None:
        self._gap_minutes = gap_minutes
        bucket = hash_bucket("feed_symbol", buckets)
        self._sessions = VersionedTable(
            spark, f"{location}/sessions", self._SCHEMA, ["feed_symbol"], bucket
        )
        self._seen = _SeenTicks(spark, f"{location}/seen")

    def read(self) -> DataFrame:
        return self._sessions.read()

    def follow(self, ticks: DataFrame) -> DataStreamWriter:
        return self._seen.first_deliveries(
            filter_priced_ticks(ticks).select("tick_id", "feed_symbol", "ts"),
            self._add_ticks,
        )

    def _add_ticks(self, ticks: DataFrame, progress: Progress) -> None:
        if not (snapshot := self._sessions.snapshot()).has_applied(progress):
            buckets = self._sessions.partitions_of(ticks)
            intervals = self._sessions.read(snapshot, buckets).unionByName(
                self._slots(ticks)
            )
            self._sessions.overwrite(
                snapshot, self._join_up(intervals), progress, buckets
            )

    def _slots(self, ticks: DataFrame) -> DataFrame:
        """Pre-aggregate trades into tumbling windows of `gap_minutes`.

        A window of this size cannot contain a session boundary, and reduces each symbol to a few dozen rows a day.
        """
        return (
            ticks.groupBy(
                "feed_symbol", period_start("ts", str(self._gap_minutes)).alias("slot")
            )
            .agg(
                F.min("ts").alias("start_ts"),
                F.max("ts").alias("end_ts"),
                count("*").alias("trades"),
            )
            .drop("slot")
        )

    def _join_up(self, intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy("feed_symbol").orderBy("start_ts", "end_ts")
        previous_max_end = F.max("end_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = col("start_ts") > previous_max_end + lit(
            timedelta(minutes=self._gap_minutes)
        )
        return (
            intervals.withColumn("after_break", is_new_session)
            .withColumn("session", count_if("after_break").over(window))
            .groupBy("feed_symbol", "session")
            .agg(
                F.min("start_ts").alias("start_ts"),
                F.max("end_ts").alias("end_ts"),
                F.sum("trades").alias("trades"),
            )
        )


class _SeenTicks:
    """Deduplication state of all trade ids seen so far, partitioned by event time, which is stable on redelivery.

    A watermark would drop late data. Without one, ids can never be evicted, so they are stored in a
    table and each batch reads only the partitions that its trades fall in.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._ids = VersionedTable(
            spark,
            location,
            "tick_id bigint, ts timestamp_ntz",
            ["tick_id"],
            _time_partition(),
        )

    def first_deliveries(
        self, ticks: DataFrame, handler: Callable[[DataFrame, Progress], None]
    ) -> DataStreamWriter:
        """Return a writer that calls `handler` with each batch's unseen trades. A restart may repeat the call."""

        def process_batch(
            batch_df: DataFrame, snapshot: Snapshot, progress: Progress
        ) -> None:
            seen_ids = self._ids.read(snapshot, self._ids.partitions_of(batch_df))
            with materialized(
                self._ids.spark,
                batch_df.distinct().join(seen_ids, "tick_id", "left_anti"),
            ) as new_ticks:
                handler(new_ticks, progress)
                self._ids.append(snapshot, new_ticks, progress)

        return foreach_batch_idempotent(ticks, self._ids, process_batch)


def _time_partition() -> Column:
    return floor(to_epoch_seconds("ts") / _PARTITION_SECONDS)
