"""Plans for backfilling daily history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlewake.jobs.backfill import backfill_csv_store, backfill_failed, backfill_store
from candlewake.jobs.bootstrap import bootstrap
from candlewake.operators.incremental import row_counts
from candlewake.plans.run_times import BACKFILL_TIME, UPDATE_TIME
from candlewake.plans.workspace import Workspace
from candlewake.schemas import BAR_COLUMNS
from candlewake.sinks.bar_store import BarStore
from candlewake.sinks.reports import write_report
from candlewake.sources.csv_files import CsvScan
from candlewake.sources.history import (
    HistoryRange,
    select_requested_ranges,
    parse_export_bars,
)
from candlewake.sources.tables import MarketTables

_TWO_YEARS = HistoryRange(as_of=BACKFILL_TIME)


def scan_history_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read exported history as bars for an explicit six months (`range`) and the default two years (`period`)."""
    requests = {
        "range": HistoryRange(start=datetime(2024, 9, 1), end=datetime(2025, 3, 1)),
        "period": _TWO_YEARS,
    }
    return select_requested_ranges(
        parse_export_bars(MarketTables(spark, data_dir).history_rows), requests
    )


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill two years into an empty CSV store and return the bars read back from it."""
    workspace = Workspace(spark, data_dir)
    report = backfill_csv_store(
        workspace.csv_folder,
        workspace.tables.watchlist,
        workspace.tables.history_frames,
        _TWO_YEARS,
    )
    write_report(report, workspace.path("report"), backfill_failed())
    return CsvScan(spark, workspace.csv_folder).rows().select(*BAR_COLUMNS)


def backfill_replace_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite stored bars with a two-year backfill and report the status of each symbol."""
    workspace = Workspace(spark, data_dir)
    return backfill_store(
        workspace.load_store(),
        workspace.tables.watchlist,
        workspace.tables.history_frames,
        _TWO_YEARS,
    )


def backfill_update_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an empty store and return the published signals with each symbol's stored bar count."""
    workspace = Workspace(spark, data_dir)
    store = BarStore(spark, workspace.path("store"))
    signal_table = workspace.signal_table()
    bootstrap(
        workspace.tables,
        store,
        signal_table,
        _TWO_YEARS,
        UPDATE_TIME,
        workspace.path("reports"),
    )
    return signal_table.read().join(row_counts(store.read(), "stored_bars"), "symbol")
