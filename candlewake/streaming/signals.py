"""Streaming jobs that compute signals from incoming bars and trades."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from candlewake import schemas
from candlewake.operators.incremental import union_bars
from candlewake.operators.joins import skew_join
from candlewake.operators.resample import filter_priced_ticks
from candlewake.operators.segments import SEGMENT, SegmentedSeries
from candlewake.operators.selection import keep_last, get_latest_rows
from candlewake.operators.series import (
    daily_window,
    filter_complete_bars,
    get_daily_closes,
    filter_timestamped_bars,
)
from candlewake.operators.signals import (
    DEFAULT_RULE,
    Crossover,
    compute_crossover_signals,
    compute_latest_signals,
    with_signals,
)
from candlewake.operators.spreading import repartition_by_key
from candlewake.operators.universe import (
    distinct_symbols,
    resolve_aliases,
    filter_to_symbols,
)
from candlewake.session import Scratch, materialized
from candlewake.sinks.bar_store import BarStore
from candlewake.sinks.versioned_table import Progress, Snapshot, VersionedTable
from candlewake.streaming.micro_batches import (
    NUM_BUCKETS,
    append_idempotent,
    hash_bucket,
    foreach_batch_idempotent,
)

_CLOSE_COLUMNS = ("symbol", "ts", "seq", "c")
_CLOSES_SCHEMA = "symbol string, ts timestamp_ntz, seq bigint, c double"


class SignalLog:
    """An append-only table with one signal per bar, for bars that arrive in `seq` order.

    Signals are never restated, so a bar is dropped unless it has a close and a later timestamp than all
    previously accepted bars. State holds only the last `rule.reach` closes per symbol.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rule: Crossover = DEFAULT_RULE,
        buckets: int = NUM_BUCKETS,
    ) -> None:
        self._rule = rule
        bucket = hash_bucket("symbol", buckets)
        self._recent = VersionedTable(
            spark, f"{location}/recent", _CLOSES_SCHEMA, ["symbol"], bucket
        )
        self._log = VersionedTable(
            spark,
            f"{location}/signals",
            f"{_CLOSES_SCHEMA}, {schemas.SIGNAL_FIELDS}",
            ["symbol", "ts"],
        )

    def read(self) -> DataFrame:
        return self._log.read()

    def follow(self, bars: DataFrame) -> DataStreamWriter:
        return foreach_batch_idempotent(
            filter_complete_bars(bars).select(*_CLOSE_COLUMNS),
            self._recent,
            self._extend,
        )

    def _extend(
        self, batch_df: DataFrame, snapshot: Snapshot, progress: Progress
    ) -> None:
        buckets = self._recent.partitions_of(batch_df)
        state_df = self._recent.read(snapshot, buckets)
        series = SegmentedSeries(
            union_bars(state_df, batch_df), ["symbol"], ["incoming", "seq"]
        )
        with Scratch(self._log.spark) as scratch:
            new_signals = append_idempotent(
                self._log, self._signals(series, scratch).where("incoming"), progress
            )
            closes = state_df.unionByName(new_signals.select(*_CLOSE_COLUMNS))
            self._recent.overwrite(
                snapshot, self._remembered(closes), progress, buckets
            )

    def _remembered(self, closes: DataFrame) -> DataFrame:
        """Return the latest closes to retain as state.

        Excludes any close that the next batch would drop because a later close has a lower `seq`.
        """
        arrival_order = struct("seq")
        latest_first_window = Window.partitionBy("symbol").orderBy(desc("ts"))
        is_in_order = arrival_order == F.min(arrival_order).over(latest_first_window)
        return (
            get_latest_rows(closes, self._rule.reach)
            .withColumn("in_order", is_in_order)
            .where("in_order")
        )

    def _signals(self, series: SegmentedSeries, scratch: Scratch) -> DataFrame:
        """Drop out-of-order bars and compute signals for the rest.

        Accepted bars arrive in timestamp order, so both steps share one sort.
        """
        if not series.is_cut:
            accepted_bars = _filter_after_high_water_mark(
                series.with_earlier_max(series.rows, mark=col("ts"))
            )
            return with_signals(accepted_bars, series.window, self._rule)
        # Both sides are co-partitioned, so their union needs no further shuffle.
        lookback_bars = repartition_by_key(
            self._run_ups(series, scratch), series.estimated_rows, *series.task_key
        )
        accepted_bars = _drop_out_of_order_bars(
            series.rows.unionByName(lookback_bars), series.window
        )
        return compute_crossover_signals(accepted_bars, self._rule, segments=series)

    def _run_ups(self, series: SegmentedSeries, scratch: Scratch) -> DataFrame:
        """Return copies of the preceding `rule.reach` accepted bars for each segment after a split.

        Of the bars that a segment would accept in isolation, earlier segments can only invalidate a prefix
        (possibly all of them). Each segment's tail is therefore enough to build the lookback of later segments.
        """
        lookback = self._rule.reach
        candidates = _drop_out_of_order_bars(
            series.rows.where(col(SEGMENT) > 0), series.window
        )
        flagged = candidates.withColumn(
            "in_tail", lead("ts", lookback).over(series.window).isNull()
        )
        segment_tails = scratch.table(flagged.where("in_tail").drop("in_tail"))
        # Replicate each bar up to the segment where it leaves the lookback window, no matter how few bars
        # the intermediate segments accept.
        needed_until = lead(SEGMENT, lookback, 0).over(
            Window.partitionBy("symbol").orderBy("ts")
        )
        return (
            _filter_after_high_water_mark(
                series.with_earlier_max(segment_tails, mark=col("ts"))
            )
            .withColumns({"needed_until": needed_until, "_copy": lit(1)})
            .withColumn(SEGMENT, explode(sequence("needed_until", col(SEGMENT) - 1)))
            .drop("needed_until")
        )


def _drop_out_of_order_bars(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Keep only bars with a later timestamp than all preceding bars in `window`."""
    high_water_mark = F.max("ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return _filter_after_high_water_mark(bars.withColumn("mark", high_water_mark))


def _filter_after_high_water_mark(bars: DataFrame) -> DataFrame:
    return bars.where(col("mark").isNull() | (col("ts") > col("mark"))).drop("mark")


class CurrentSignals:
    """A table of the latest signal per tracked symbol, with support for late and revised bars.

    State holds only the last `rule.reach + 1` timestamps per symbol. Older bars cannot affect the
    latest signal, so the result is independent of arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rule: Crossover = DEFAULT_RULE,
        buckets: int = NUM_BUCKETS,
    ) -> None:
        self._rule = rule
        bucket = hash_bucket("symbol", buckets)
        self._recent = VersionedTable(
            spark, f"{location}/recent", _CLOSES_SCHEMA, ["symbol"], bucket
        )
        self._signals = VersionedTable(
            spark,
            f"{location}/signals",
            schemas.LATEST_SIGNALS_SCHEMA,
            ["symbol"],
            bucket,
        )

    def read(self) -> DataFrame:
        return self._signals.read()

    def follow(self, bars: DataFrame, symbols: DataFrame) -> DataStreamWriter:
        def refresh_signals(
            batch_df: DataFrame, snapshot: Snapshot, progress: Progress
        ) -> None:
            batch_df = filter_to_symbols(batch_df, symbols)
            buckets = self._recent.partitions_of(batch_df)
            bar_versions = self._recent.read(snapshot, buckets).unionByName(batch_df)
            recent_bars = get_latest_rows(
                keep_last(bar_versions, ["symbol", "ts"], ["seq"]), self._rule.reach + 1
            )
            with materialized(
                self._signals.spark, recent_bars.drop("recency")
            ) as closes:
                signals = compute_latest_signals(closes, self._rule)
                self._signals.overwrite(
                    self._signals.snapshot(), signals, partitions=buckets
                )
                self._recent.overwrite(snapshot, closes, progress, buckets)

        return foreach_batch_idempotent(
            filter_timestamped_bars(bars).select(*_CLOSE_COLUMNS),
            self._recent,
            refresh_signals,
        )


class ProvisionalSignals:
    """A table of provisional daily signals that treat each day's latest trade as its close."""

    _KEY = ["symbol", "bar_date"]
    _SCHEMA = (
        "symbol string, bar_date date, price double, sma_s double, sma_l double, direction string, "
        "ts timestamp_ntz, tick_id bigint"
    )

    def __init__(
        self, spark: SparkSession, location: str, rule: Crossover = DEFAULT_RULE
    ) -> None:
        self._rule = rule
        self._signals = VersionedTable(
            spark, location, self._SCHEMA, self._KEY, unix_date("bar_date")
        )
        self._history: tuple[int, DataFrame, Scratch] | None = None

    def read(self) -> DataFrame:
        return self._signals.read().drop("ts", "tick_id")

    def follow(
        self, ticks: DataFrame, symbols: DataFrame, aliases: DataFrame, store: BarStore
    ) -> DataStreamWriter:
        """Return a writer that upserts provisional signals from `ticks`.

        `store` is never modified. It is reloaded whenever another job has updated it.
        """
        symbol_mapping = resolve_aliases(distinct_symbols(symbols), aliases)

        def upsert_signals(
            batch_df: DataFrame, snapshot: Snapshot, progress: Progress
        ) -> None:
            columns = [*self._KEY, "price", "ts", "tick_id"]
            updates_df = keep_last(
                batch_df, ["feed_symbol", "bar_date"], ["ts", "tick_id"]
            )
            updates_df = skew_join(updates_df, symbol_mapping, ["feed_symbol"]).select(
                *columns
            )
            partitions = self._signals.partitions_of(batch_df)
            existing_df = (
                self._signals.read(snapshot, partitions)
                .join(updates_df, self._KEY, "left_semi")
                .select(*columns)
            )
            latest_df = keep_last(
                existing_df.unionByName(updates_df), self._KEY, ["ts", "tick_id"]
            )
            history = self._daily_closes(store, symbols)
            with materialized(self._signals.spark, latest_df) as trades:
                self._signals.replace(
                    snapshot,
                    self._as_next_close(trades, history),
                    trades,
                    progress,
                    partitions,
                )

        dated_ticks = filter_priced_ticks(ticks).withColumn(
            "bar_date", col("ts").cast("date")
        )
        return foreach_batch_idempotent(
            dated_ticks.select("feed_symbol", "bar_date", "price", "ts", "tick_id"),
            self._signals,
            upsert_signals,
        )

    def _daily_closes(self, store: BarStore, symbols: DataFrame) -> DataFrame:
        """Return the cached daily closes for the store's latest version, freeing any stale cached version."""
        snapshot = store.snapshot()
        if self._history is None or self._history[0] != snapshot.version:
            if self._history:
                self._history[2].free()
            # A close is needed from the following day until it leaves the lookback window.
            needed_until = lead("bar_date", self._rule.reach).over(daily_window())
            closes = get_daily_closes(
                filter_to_symbols(store.read(snapshot), symbols)
            ).withColumn("needed_until", needed_until)
            scratch = Scratch(store.spark)
            self._history = (
                snapshot.version,
                scratch.table(closes.withColumnRenamed("bar_date", "close_date")),
                scratch,
            )
        return self._history[1]

    def _as_next_close(self, trades: DataFrame, history: DataFrame) -> DataFrame:
        """Compute each trade's signal by appending its price to the stored closes of earlier days."""
        min_date = trades.agg(F.min("bar_date")).first()[0]

        def is_needed_on(bar_date: Column) -> Column:
            return col("needed_until").isNull() | (col("needed_until") >= bar_date)

        lookback_closes = (
            trades.select(*self._KEY)
            .join(history.where(is_needed_on(lit(min_date))), "symbol")
            .where(
                (col("close_date") < col("bar_date")) & is_needed_on(col("bar_date"))
            )
        )
        provisional_closes = trades.withColumns(
            {"close_date": col("bar_date"), "c": col("price")}
        )
        closes = lookback_closes.unionByName(
            provisional_closes, allowMissingColumns=True
        )
        signals = with_signals(
            closes, Window.partitionBy(*self._KEY).orderBy("close_date"), self._rule
        )
        return signals.where(col("close_date") == col("bar_date"))
