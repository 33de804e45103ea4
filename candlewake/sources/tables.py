"""Readers for the market data tables in a landing folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from candlewake import schemas
from candlewake.files import SharedPath
from candlewake.operators.universe import filter_to_symbols

# Approximate minimum amount of compressed text that justifies a separate task.
_TEXT_BYTES_PER_TASK = 256 * 1024
_SPLIT_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class MarketTables:
    """Reads `<folder>/<table>.parquet` with its declared schema."""

    spark: SparkSession
    folder: str

    @property
    def watchlist(self) -> DataFrame:
        """The configured symbols. May contain duplicates."""
        return self._read("watchlist", schemas.WATCHLIST_SCHEMA)

    @property
    def aliases(self) -> DataFrame:
        """Mapping from configured symbols to feed symbols, where they differ."""
        return self._read("symbol_aliases", schemas.ALIASES_SCHEMA)

    @property
    def bars(self) -> DataFrame:
        """Stored bars, typed but not cleaned; `seq` is their order of arrival."""
        return self._read("bars", schemas.BARS_SCHEMA)

    @property
    def tracked_bars(self) -> DataFrame:
        """Stored bars filtered to the symbols on the watchlist."""
        return filter_to_symbols(self.bars, self.watchlist)

    @property
    def payloads(self) -> DataFrame:
        """Raw candle feed responses, including redeliveries and errors."""
        return self._read_text("candle_payloads", schemas.PAYLOADS_SCHEMA)

    @property
    def file_archive(self) -> DataFrame:
        """An archived CSV store, with one row per file."""
        return self._read("store_files", schemas.FILE_ARCHIVE_SCHEMA)

    @property
    def history_frames(self) -> DataFrame:
        """Daily history downloads, each with its original headers."""
        return self._read_text("history_frames", schemas.HISTORY_FRAMES_SCHEMA)

    @property
    def history_rows(self) -> DataFrame:
        """A flat text export of daily history."""
        return self._read_text("history_rows", schemas.HISTORY_ROWS_SCHEMA)

    @property
    def ticks(self) -> DataFrame:
        """Individual trades, including redeliveries."""
        return self._read("ticks", schemas.TICKS_SCHEMA)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def _read_text(self, table: str, schema: str) -> DataFrame:
        """Read a table whose text is far more expensive to parse than to shuffle.

        A table that fits in one input split may be a single row group, which would be parsed on one core,
        so it is repartitioned first. Larger tables, and those with enough files for most of the tasks,
        are already read in parallel.
        """
        df = self._read(table, schema)
        size_bytes = SharedPath(self.spark, self.path(table)).size()
        num_tasks = min(
            self.spark.sparkContext.defaultParallelism,
            size_bytes // _TEXT_BYTES_PER_TASK,
        )
        needs_repartition = (
            num_tasks > 1
            and size_bytes <= _SPLIT_BYTES
            and 2 * len(df.inputFiles()) <= num_tasks
        )
        return df.repartition(num_tasks) if needs_repartition else df
