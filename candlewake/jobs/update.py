"""Update job: upsert landed feed responses into the stored series.

A symbol with any invalid response is left unchanged and reported as failed. Other symbols are still updated.
"""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when, year, zeroifnull

from candlewake.functions.times import (
    from_epoch_seconds,
    time_literal,
    to_epoch_seconds,
)
from candlewake.operators.incremental import (
    compute_fetch_windows,
    upsert_bars,
    filter_to_fetch_windows,
)
from candlewake.operators.joins import skew_join
from candlewake.operators.resample import aggregate_ticks_to_bars
from candlewake.operators.series import filter_timestamped_bars
from candlewake.operators.universe import (
    distinct_symbols,
    exclude_symbols,
    resolve_aliases,
    filter_to_symbols,
)
from candlewake.schemas import BAR_COLUMNS, OHLCV
from candlewake.session import materialize
from candlewake.sinks.bar_store import BarStore
from candlewake.sinks.csv_store import write_csv_series
from candlewake.sinks.reports import write_report
from candlewake.sinks.versioned_table import ConcurrentWriteError, Snapshot
from candlewake.sources.csv_files import CsvScan
from candlewake.sources.payloads import (
    validate_payloads,
    decode_candles,
    get_payload_errors,
)

CONFLICT_ERROR = "the series changed after it was read"
NO_TIME_HEADER_ERROR = "the stored file has no time header"
UNWRITABLE_TIME_ERROR = (
    "a candle lies outside the years 1 to 9999, which a CSV series cannot hold"
)


def run_update(
    spark: SparkSession,
    store_location: str,
    symbols: DataFrame,
    payloads: DataFrame,
    report_folder: str,
    incremental_as_of: datetime | None = None,
) -> DataFrame:
    """Run one update of a bar store, and write a JSON report of `symbol, failed, added, kept, error`.

    `kept` is the symbol's row count after the update and `added` is the net change. Replaced bars do not
    count as added, and removing stored duplicates can make `added` negative. If `incremental_as_of` is set,
    only bars between a symbol's high-water mark (its latest stored timestamp) and that time are loaded.
    """
    prepared = prepare_update(BarStore(spark, store_location), symbols, payloads)
    report = (
        prepared.past_the_mark(incremental_as_of) if incremental_as_of else prepared
    ).commit()
    return write_report(report, report_folder, col("failed"))


@dataclass(frozen=True)
class PreparedUpdate:
    """Validated new bars and the store snapshot to merge them into."""

    store: BarStore
    base: Snapshot
    symbols: DataFrame
    new_bars: DataFrame
    errors: DataFrame

    def past_the_mark(self, now: datetime) -> "PreparedUpdate":
        """Return a copy with only the bars between each symbol's high-water mark and `now`.

        Use this when the feed table covers more than the fetch window. Late and revised bars are excluded.
        """
        fetch_windows = compute_fetch_windows(
            self.symbols, self.store.read(self.base), now
        )
        return replace(
            self,
            new_bars=materialize(filter_to_fetch_windows(self.new_bars, fetch_windows)),
        )

    def commit(self) -> DataFrame:
        """Upsert the new bars, rewriting the affected series, and return the report.

        Concurrent runs are supported. A series modified by another writer since the base snapshot is
        skipped, and its symbol fails with `CONFLICT_ERROR`. All other symbols are still committed.
        """
        new_bars = self.new_bars
        errors = self.errors
        base_snapshot = self.base
        while True:
            latest_snapshot = self.store.snapshot()
            if latest_snapshot.version != base_snapshot.version:
                conflicts = materialize(
                    filter_to_symbols(
                        self.store.changed_symbols(base_snapshot, latest_snapshot),
                        new_bars,
                    )
                )
                errors = errors.unionByName(
                    conflicts.withColumn("error", lit(CONFLICT_ERROR))
                )
                new_bars = exclude_symbols(new_bars, conflicts)
                base_snapshot = latest_snapshot
            try:
                return self._report(
                    base_snapshot, self.store.upsert(base_snapshot, new_bars), errors
                )
            except ConcurrentWriteError:
                continue

    def _report(
        self, before: Snapshot, after: Snapshot, errors: DataFrame
    ) -> DataFrame:
        succeeded = col("error").isNull()
        return (
            distinct_symbols(self.symbols)
            .join(self.store.row_counts(before, after), "symbol", "left")
            .join(errors, "symbol", "left")
            .select(
                "symbol",
                (~succeeded).alias("failed"),
                when(succeeded, zeroifnull("after") - zeroifnull("before")).alias(
                    "added"
                ),
                when(succeeded, zeroifnull("after")).alias("kept"),
                "error",
            )
        )


def prepare_update(
    store: BarStore, symbols: DataFrame, payloads: DataFrame
) -> PreparedUpdate:
    """Validate the tracked symbols' payloads and capture the current snapshot, without modifying the store."""
    base_snapshot = store.snapshot()
    parsed_payloads = check_tracked_payloads(symbols, payloads)
    errors = materialize(get_payload_errors(parsed_payloads))
    return PreparedUpdate(
        store,
        base_snapshot,
        symbols,
        decode_candles(exclude_symbols(parsed_payloads, errors)),
        errors,
    )


def check_tracked_payloads(symbols: DataFrame, payloads: DataFrame) -> DataFrame:
    """Validate the tracked symbols' payloads, materializing the result so they are parsed only once."""
    return materialize(
        validate_payloads(filter_to_symbols(payloads, symbols)).drop("payload")
    )


def update_csv_store(
    spark: SparkSession,
    folder: str,
    symbols: DataFrame,
    payloads: DataFrame,
    incremental_as_of: datetime | None = None,
) -> DataFrame:
    """Update a CSV store in place, and return `symbol, written, error` for every tracked symbol.

    Rewritten series are deduplicated by timestamp, at second precision. Lines without a valid timestamp
    are dropped. If `incremental_as_of` is set, only bars between a symbol's high-water mark and that
    time are loaded.
    """
    parsed_payloads = check_tracked_payloads(symbols, payloads)
    candles = decode_candles(parsed_payloads).withColumn(
        "ts", from_epoch_seconds(to_epoch_seconds("ts"))
    )
    scan = CsvScan(spark, folder, symbols)
    header_errors = scan.lacking("time").withColumn("error", lit(NO_TIME_HEADER_ERROR))
    has_out_of_range_year = bool_or(~year("ts").between(1, 9999))
    candle_statuses = candles.groupBy("symbol").agg(
        when(has_out_of_range_year, UNWRITABLE_TIME_ERROR).alias("error")
    )
    # Only symbols with an error or candles appear here, so a null error means the symbol has new bars.
    statuses = (
        get_payload_errors(parsed_payloads)
        .unionByName(header_errors)
        .unionByName(candle_statuses)
    )
    statuses = materialize(
        statuses.groupBy("symbol").agg(F.min("error").alias("error"))
    )
    errors = statuses.where(col("error").isNotNull())
    changed = statuses.where(col("error").isNull())

    stored_bars = filter_timestamped_bars(scan.rows()).select(
        col("line_no").alias("seq"), *BAR_COLUMNS
    )
    new_bars = exclude_symbols(candles, errors)
    if incremental_as_of:
        new_bars = changed = materialize(
            filter_to_fetch_windows(
                new_bars, compute_fetch_windows(symbols, stored_bars, incremental_as_of)
            )
        )
    write_csv_series(
        materialize(upsert_bars(stored_bars, new_bars, symbols=changed)), folder
    )

    written_symbols = distinct_symbols(changed).withColumn("written", lit(True))
    report = (
        distinct_symbols(symbols)
        .join(written_symbols, "symbol", "left")
        .join(errors, "symbol", "left")
    )
    return report.fillna({"written": False})


def update_from_ticks(
    store: BarStore,
    symbols: DataFrame,
    aliases: DataFrame,
    ticks: DataFrame,
    now: datetime,
) -> DataFrame:
    """Aggregate ticks into daily bars, then append and return those after each symbol's high-water mark.

    Only days that ended by `now` are stored, because later runs never reprocess a stored day.
    """
    base_snapshot = store.snapshot()
    symbol_mapping = resolve_aliases(distinct_symbols(symbols), aliases)
    closed_bars = aggregate_ticks_to_bars(ticks, "D").where(
        col("ts") < time_literal(now).cast("date")
    )
    candidates = skew_join(closed_bars, symbol_mapping, ["feed_symbol"]).select(
        "symbol", "feed_symbol", "ts", *OHLCV
    )
    new_bars = materialize(
        filter_to_fetch_windows(
            candidates, compute_fetch_windows(symbols, store.read(base_snapshot), now)
        )
    )
    with store.arriving(base_snapshot, new_bars, ["ts", "symbol"]) as (
        sequenced_bars,
        numbering,
    ):
        store.append(base_snapshot, sequenced_bars, numbering)
    return new_bars
