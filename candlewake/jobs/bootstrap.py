"""Initial load for a new deployment."""

from datetime import datetime

from pyspark.sql.functions import col

from candlewake.jobs.backfill import backfill_failed, backfill_store
from candlewake.jobs.publish import Publisher, publish_failed
from candlewake.jobs.update import prepare_update
from candlewake.sinks.bar_store import BarStore
from candlewake.sinks.reports import write_report
from candlewake.sinks.signal_table import SignalTable
from candlewake.sources.history import HistoryRange
from candlewake.sources.tables import MarketTables


def bootstrap(
    tables: MarketTables,
    store: BarStore,
    signal_table: SignalTable,
    history_range: HistoryRange,
    run_time: datetime,
    report_folder: str,
) -> None:
    """Run backfill, update and publish in sequence, each reading the previous stage's output.

    Each stage writes its own report. A symbol that fails in one stage is still processed by the next.
    """
    symbols = tables.watchlist
    backfill_report = backfill_store(
        store, symbols, tables.history_frames, history_range
    )
    write_report(backfill_report, f"{report_folder}/backfill", backfill_failed())
    update_report = prepare_update(store, symbols, tables.payloads).commit()
    write_report(update_report, f"{report_folder}/update", col("failed"))
    publish_report = Publisher(signal_table, symbols).publish_latest(
        store.read(), run_time
    )
    write_report(publish_report, f"{report_folder}/publish", publish_failed())
