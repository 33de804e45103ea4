"""Store-wide maintenance jobs: compaction, CSV migration and dashboard summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, when

from candlewake.functions.numbers import is_finite
from candlewake.operators.joins import skew_join
from candlewake.operators.selection import keep_last
from candlewake.operators.series import filter_complete_bars, replace_nan_with_null
from candlewake.operators.universe import distinct_symbols, filter_to_symbols
from candlewake.schemas import BAR_COLUMNS
from candlewake.session import materialize
from candlewake.sinks.bar_store import CLUSTERING_KEY, BarStore
from candlewake.sinks.versioned_table import VersionedTable
from candlewake.sources.csv_files import CsvScan

REJECT_SCHEMA = "symbol string, file string, line_no bigint, text string, reason string"
_LINE_OUTCOMES = ("bad_time", "no_close", "superseded", "loaded")


def compact_store(store: BarStore) -> DataFrame:
    """Deduplicate the store to the latest complete version of each bar, and return the result.

    `versions` is the number of complete rows per bar before compaction. The previous snapshot stays
    current until the new one is committed, so an interrupted run loses no data.
    """
    base_snapshot = store.snapshot()
    stored_bars = store.read(base_snapshot)
    complete_bars = store.arrange(
        replace_nan_with_null(filter_complete_bars(stored_bars)).drop("versions"),
        stored_bars.count(),
    )
    compacted = keep_last(
        complete_bars, CLUSTERING_KEY, ["seq"], count("*").alias("versions")
    )
    new_snapshot = store.overwrite(
        base_snapshot, compacted.withColumn("sole", lit(True)), arranged=True
    )
    return store.read(new_snapshot).select(*BAR_COLUMNS, "seq", "versions")


def migrate_csv_store(folder: str, store: BarStore, reject_location: str) -> DataFrame:
    """Load every series of a CSV store into `store`, and return line counts by symbol and outcome.

    The last complete line per symbol and timestamp is loaded. All other lines are written to a reject
    table with `REJECT_SCHEMA`. The migration is idempotent.
    """
    scan = CsvScan(store.spark, folder)
    symbols = scan.files().select("symbol")
    lines = materialize(_classify_lines(materialize(scan.rows().drop("row_no"))))
    is_loaded = col("reason") == "loaded"

    reject_table = VersionedTable(
        store.spark, reject_location, REJECT_SCHEMA, ["symbol"]
    )
    reject_table.replace(reject_table.snapshot(), lines.where(~is_loaded), symbols)
    store.replace_series(
        store.snapshot(),
        lines.where(is_loaded).withColumnRenamed("line_no", "seq"),
        symbols,
    )

    counts = lines.groupBy("symbol").agg(
        count("*").alias("data_lines"),
        *[
            count_if(col("reason") == outcome).alias(outcome)
            for outcome in _LINE_OUTCOMES
        ],
        F.min(when(is_loaded, col("ts"))).alias("first_ts"),
        F.max(when(is_loaded, col("ts"))).alias("last_ts"),
    )
    return symbols.join(counts, "symbol", "left").fillna(0)


def _classify_lines(lines: DataFrame) -> DataFrame:
    duplicate_keys = (
        filter_complete_bars(lines)
        .groupBy("symbol", "ts")
        .agg(F.max("line_no").alias("last_line"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    reason = (
        when(col("ts").isNull(), "bad_time")
        .when(col("c").isNull(), "no_close")
        .when(col("line_no") < col("last_line"), "superseded")
        .otherwise("loaded")
    )
    joined = skew_join(lines, materialize(duplicate_keys), ["symbol", "ts"], "left")
    return joined.select(*lines.columns, reason.alias("reason"))


def summarize_symbols(symbols: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the row count, timestamp range and latest valid close for each tracked symbol."""
    is_valid = col("ts").isNotNull() & is_finite("c")
    stats = (
        filter_to_symbols(bars, symbols)
        .groupBy("symbol")
        .agg(
            count("*").alias("bar_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            max_by("c", when(is_valid, struct("ts", "seq"))).alias("last_close"),
        )
    )
    return (
        distinct_symbols(symbols).join(stats, "symbol", "left").fillna({"bar_count": 0})
    )
