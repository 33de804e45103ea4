"""A temporary, isolated environment for a single plan run."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from candlewake.files import SharedPath
from candlewake.jobs.views import DEFAULT_PREFIX
from candlewake.session import create_scratch_dir
from candlewake.sinks.bar_store import BarStore
from candlewake.sinks.documents import restore_files
from candlewake.sinks.signal_table import SignalTable
from candlewake.sources.tables import MarketTables
from candlewake.streaming.micro_batches import run_available_now, read_parquet_stream


class Workspace:
    """The input tables, plus a scratch directory and a catalog namespace unique to this run."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.tables = MarketTables(spark, data_dir)
        self.root = create_scratch_dir(spark, "run")
        self.namespace = f"market_{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def csv_folder(self) -> str:
        return self.path(DEFAULT_PREFIX)

    def load_store(self) -> BarStore:
        """Create a bar store at `path("store")`, initialized from the input bars table."""
        store = BarStore(self.spark, self.path("store"))
        store.adopt(self.tables.path("bars"))
        return store

    def restore_csv_store(self, file_filter: Column | None = None) -> str:
        """Restore the archived CSV store, or only the files matching `file_filter`, and return the CSV directory."""
        archive = self.tables.file_archive
        SharedPath(self.spark, self.csv_folder).make_folder()
        restore_files(
            archive if file_filter is None else archive.where(file_filter), self.root
        )
        return self.csv_folder

    def signal_table(self) -> SignalTable:
        return SignalTable(self.spark, self.path("warehouse"), self.namespace)

    def replay(
        self,
        df: DataFrame,
        arrival_col: str,
        build_writer: Callable[[DataFrame], DataStreamWriter],
    ) -> None:
        """Stream `df` in two batches split at the approximate median `arrival_col`, with a restart between them."""
        landing_dir = create_scratch_dir(self.spark, "landing")
        writer = build_writer(
            read_parquet_stream(self.spark, landing_dir, df.schema.toDDL())
        )
        # Collect the median once: a second approximation could differ and drop the rows between the two values.
        approx_median = df.select(
            percentile_approx(arrival_col, 0.5, 100).cast("string")
        ).first()[0]
        split_point = lit(approx_median).cast(df.schema[arrival_col].dataType)
        for batch_filter in (
            col(arrival_col) <= split_point,
            col(arrival_col) > split_point,
        ):
            df.where(batch_filter).write.mode("append").parquet(landing_dir)
            run_available_now(writer, self.path("checkpoint"))
