"""Backfill: replace each tracked symbol's series with its cleaned history download."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from candlewake.operators.selection import keep_first
from candlewake.operators.series import filter_timestamped_bars
from candlewake.operators.universe import distinct_symbols, filter_to_symbols
from candlewake.schemas import BAR_COLUMNS
from candlewake.session import materialize
from candlewake.sinks.bar_store import BarStore
from candlewake.sinks.csv_store import write_csv_series
from candlewake.sources.history import (
    HistoryRange,
    explode_downloads,
    get_latest_downloads,
    resolve_headers,
)

WRITTEN, UNTRACKED = "written", "untracked"


def backfill_failed() -> Column:
    """Return a predicate matching backfill report rows whose symbol could not be written."""
    return ~col("status").isin(WRITTEN, UNTRACKED)


def clean_history(
    symbols: DataFrame, frames: DataFrame, history_range: HistoryRange
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned bars and a `symbol, status` report covering every tracked symbol.

    The status is `written`, `no_data` or `missing_column`. Deduplication keeps the first row per symbol and
    timestamp. Incomplete rows are dropped beforehand so they never take precedence over a complete duplicate.
    """
    rows = explode_downloads(
        resolve_headers(get_latest_downloads(filter_to_symbols(frames, symbols)))
    )
    # Collapse excluded rows into one with a null timestamp, so a single parse yields both bars and statuses.
    valid_ts = when(col("c").isNotNull() & history_range.contains(col("ts")), col("ts"))
    deduplicated = materialize(
        keep_first(
            rows.withColumn("ts", valid_ts), ["symbol", "problem", "ts"], ["seq"]
        )
    )
    statuses = deduplicated.select(
        "symbol", coalesce("problem", lit(WRITTEN)).alias("status")
    ).distinct()
    report = (
        distinct_symbols(symbols)
        .join(statuses, "symbol", "left")
        .fillna({"status": "no_data"})
    )
    return filter_timestamped_bars(deduplicated).select(
        "seq", *BAR_COLUMNS
    ), materialize(report)


def backfill_csv_store(
    folder: str, symbols: DataFrame, frames: DataFrame, history_range: HistoryRange
) -> DataFrame:
    """Backfill a CSV store and return `symbol, status`. Files for failed symbols are left unchanged."""
    bars, report = clean_history(symbols, frames, history_range)
    write_csv_series(bars, folder, report.where(col("status") == WRITTEN))
    return report


def backfill_store(
    store: BarStore, symbols: DataFrame, frames: DataFrame, history_range: HistoryRange
) -> DataFrame:
    """Backfill a bar store and report on every tracked or stored symbol.

    A series with status `written` is overwritten even if no bars remain after cleaning.
    Failed and untracked symbols are left unchanged.
    """
    bars, statuses = clean_history(symbols, frames, history_range)
    base_snapshot = store.snapshot()
    new_snapshot = store.replace_series(
        base_snapshot, bars, statuses.where(col("status") == WRITTEN)
    )

    counts_before = (
        store.read(base_snapshot).groupBy("symbol").agg(count("*").alias("rows_before"))
    )
    stats_after = (
        store.read(new_snapshot)
        .groupBy("symbol")
        .agg(
            count("*").alias("rows_after"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    report = statuses.join(counts_before, "symbol", "full").join(
        stats_after, "symbol", "left"
    )
    return report.fillna({"status": UNTRACKED, "rows_before": 0, "rows_after": 0})
