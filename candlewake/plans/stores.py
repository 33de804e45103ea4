"""Plans that read, export and maintain entire stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from candlewake.jobs import maintenance, views
from candlewake.plans.workspace import Workspace
from candlewake.schemas import BAR_COLUMNS, OHLCV
from candlewake.sinks.bar_store import BarStore
from candlewake.sinks.csv_store import write_csv_series
from candlewake.sinks.documents import read_summaries, write_summaries
from candlewake.sources.csv_files import CsvScan, read_all_prices, read_series


def scan_symbol_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the tracked symbols' CSV files, mapping columns by header and converting times to UTC."""
    workspace = Workspace(spark, data_dir)
    return read_series(spark, workspace.restore_csv_store(), workspace.tables.watchlist)


def scan_all_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV files directly into typed rows, without using the catalog."""
    return read_all_prices(spark, Workspace(spark, data_dir).restore_csv_store())


def raw_prices_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV files as one catalog table, with unparsed timestamps and each row's source file."""
    return spark.table(_define_raw_prices(Workspace(spark, data_dir))).select(
        "file_path", "time_text", *OHLCV
    )


def prices_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and query the typed SQL view over all CSV files."""
    workspace = Workspace(spark, data_dir)
    _define_raw_prices(workspace)
    return spark.table(views.define_prices(spark, workspace.namespace)).select(
        *BAR_COLUMNS
    )


def signals_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and query the SQL view of full-history crossovers, which averages over partial windows."""
    workspace = Workspace(spark, data_dir)
    _define_raw_prices(workspace)
    views.define_prices(spark, workspace.namespace)
    return spark.table(views.define_price_signals(spark, workspace.namespace))


def export_symbol_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored bars as one CSV file per symbol, and read the rows back."""
    workspace = Workspace(spark, data_dir)
    write_csv_series(workspace.tables.bars, workspace.csv_folder)
    # These values were written from doubles, so a plain cast round-trips them, including infinities.
    exported_df = CsvScan(spark, workspace.csv_folder).rows(
        number=lambda col: nullif(col, lit("")).cast("double")
    )
    return exported_df.select("symbol", "row_no", "ts", *OHLCV)


def write_symbol_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON summary for each tracked symbol, and read the summaries back."""
    workspace = Workspace(spark, data_dir)
    summaries = maintenance.summarize_symbols(
        workspace.tables.watchlist, workspace.tables.bars
    )
    write_summaries(summaries, workspace.csv_folder)
    return read_summaries(spark, workspace.csv_folder, summaries.schema)


def migrate_csv_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the CSV store to a bar store and a reject table, and reconcile line counts per file."""
    workspace = Workspace(spark, data_dir)
    store = BarStore(spark, workspace.path("store"))
    return maintenance.migrate_csv_store(
        workspace.restore_csv_store(), store, workspace.path("rejects")
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store to one complete bar per symbol and timestamp, and return the result."""
    return maintenance.compact_store(Workspace(spark, data_dir).load_store())


def _define_raw_prices(workspace: Workspace) -> str:
    workspace.restore_csv_store()
    return views.define_raw_prices(
        workspace.spark,
        workspace.path("warehouse"),
        workspace.namespace,
        workspace.root,
    )
