"""Spark session setup and scratch storage that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, zeroifnull

from candlewake.files import OwnedFolder

BROADCAST_BYTES_SETTING = "spark.candlewake.broadcastBytes"
_BROADCAST_BYTES = 64 * 1024 * 1024
# Per-row hash table overhead, in addition to the row's values.
_ROW_OVERHEAD_BYTES = 64


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session configured for the jobs. The library also works with any existing session."""
    builder = SparkSession.builder.appName("candlewake")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Recording a Python call site for every column expression makes large plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # The default cache holds only 100 generated classes, forcing recompilation in jobs that repeat steps.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Bars compress well and window functions are CPU-bound, so even small shuffles benefit from all cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # Stores have a directory per month. Listing ten years of them is faster on the driver than in a job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    }
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="candlewake-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    folder = OwnedFolder(spark, get_checkpoint_dir(spark), label)
    folder.remove_at_exit()
    return str(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table once and return a DataFrame that reads from it.

    This truncates the lineage durably. Unlike a checkpoint, a table supports column pruning and gives
    the planner accurate size statistics, which determine whether a join side is broadcast.
    """
    return _materialize_as_parquet(
        rows.sparkSession, rows, create_scratch_dir(rows.sparkSession, "stage")
    )


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block, so long-running streams do not leak scratch files."""
    with Scratch(spark) as scratch:
        yield scratch.table(rows)


class Scratch:
    """Storage for a job's intermediate tables, deleted at the end of a `with` block or at application exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = OwnedFolder(spark, get_checkpoint_dir(spark), "stage")
        self._folder.remove_at_exit()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.free()

    def free(self) -> None:
        self._folder.remove()

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` for the lifetime of this scratch space."""
        return _materialize_as_parquet(self._spark, rows, str(self._new_folder()))

    def join_side(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` and hint a broadcast join if the measured size allows, or else a sort-merge join.

        The threshold is higher than Spark's own, for joins whose other side is far more expensive to shuffle.
        """
        folder = self._new_folder()
        table = _materialize_as_parquet(self._spark, rows, str(folder))
        threshold = int(
            self._spark.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES))
        )
        # Parquet can compress rows 100x, so a table that is small on disk is also measured as text.
        row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
        can_broadcast = (
            folder.size() <= threshold
            and table.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= threshold
        )
        # Without the merge hint, Spark would auto-broadcast a highly compressed table based on its file size.
        return table.hint("broadcast" if can_broadcast else "merge")

    def _new_folder(self) -> OwnedFolder:
        return OwnedFolder(self._spark, str(self._folder), "table")


def _materialize_as_parquet(
    spark: SparkSession, rows: DataFrame, folder: str
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema, which the optimizer prunes from any plan that uses it."""
    return spark.sql(f"SELECT from_json('', '{schema}') AS fields LIMIT 0").select(
        "fields.*"
    )
