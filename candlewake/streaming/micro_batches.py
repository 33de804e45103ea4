"""Helpers for streaming from a file source and applying each micro-batch to a table exactly once."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from candlewake.session import materialized
from candlewake.sinks.versioned_table import Progress, Snapshot, VersionedTable
from candlewake.sources.csv_lines import STREAM_OPTIONS

# Default number of state buckets. A table's bucket count must not change after it is created.
NUM_BUCKETS = 16

# Called with a micro-batch, the table snapshot before that batch, and the progress to commit with the result.
BatchHandler = Callable[[DataFrame, Snapshot, Progress], None]


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, with no limit on file age."""
    reader = spark.readStream.schema(schema).options(**STREAM_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()


def foreach_batch_idempotent(
    stream_df: DataFrame,
    table: VersionedTable,
    handler: BatchHandler,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Return a writer that calls `handler` for each non-empty micro-batch not yet committed to `table`.

    `prepare` runs on the batch as it is scanned. Use it for operations that streaming DataFrames do not
    support, such as assigning line numbers.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids are only unique within a checkpoint, and the query id identifies the checkpoint.
        query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        progress = {f"stream {query_id}": batch_id}
        snapshot = table.snapshot()
        # Skipped batches must still be computed, or the stream's state store would miss their updates.
        with materialized(table.spark, prepare(batch_df)) as prepared_df:
            if not snapshot.has_applied(progress) and not prepared_df.isEmpty():
                handler(prepared_df, snapshot, progress)

    return stream_df.writeStream.foreachBatch(process_batch)


def hash_bucket(column: str, num_buckets: int) -> Column:
    """Return the hash bucket of a state key, so that a batch reads and rewrites only the affected buckets."""
    return pmod(xxhash64(column), lit(num_buckets))


def append_idempotent(
    table: VersionedTable, df: DataFrame, progress: Progress
) -> DataFrame:
    """Append a micro-batch to a side output, unless an interrupted attempt already committed it.

    Returns the rows for downstream use. Newly written rows are read back to avoid recomputing them.
    """
    snapshot = table.snapshot()
    if snapshot.has_applied(progress):
        return df
    return table.read_added(snapshot, table.append(snapshot, df, progress))
