"""Sinks that write one file per row: per-symbol JSON summaries and files restored from an archive table."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct, to_json
from pyspark.sql.types import StructType

from candlewake.files import SharedPath
from candlewake.functions.symbols import escape_name, escape_path
from candlewake.sources.csv_lines import LISTING_OPTIONS

SUMMARY_SUFFIX = "_summary.json"
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_summaries(summaries: DataFrame, folder: str) -> None:
    """Overwrite `SYMBOL_summary.json` for each row. Accepts any DataFrame with one row per symbol."""
    root = SharedPath(summaries.sparkSession, folder)
    file_name = concat(
        escape_name("symbol", root.opens_unicode_names()), lit(SUMMARY_SUFFIX)
    )
    document = to_json(struct(*summaries.columns), JSON_OPTIONS)
    _write_files(
        summaries.select(file_name.alias("path"), document.alias("text")), root
    )


def read_summaries(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the JSON summaries in `folder`, ignoring all other files."""
    options = LISTING_OPTIONS | JSON_OPTIONS | {"pathGlobFilter": f"*{SUMMARY_SUFFIX}"}
    return spark.read.schema(schema).options(**options).json(folder)


def restore_files(archive: DataFrame, folder: str) -> None:
    """Write each row of a `file_path, file_text` table as a file under `folder`."""
    root = SharedPath(archive.sparkSession, folder)
    path = escape_path("file_path", root.opens_unicode_names())
    _write_files(
        archive.select(path.alias("path"), col("file_text").alias("text")), root
    )


def run_for_effect(df: DataFrame, action: Callable[[Iterator[dict]], None]) -> None:
    """Call `action` on the rows of each partition. It must be idempotent, since tasks can be retried."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        action(row for batch in batches for row in batch.to_pylist())
        return iter(())

    df.mapInArrow(process_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()


def _write_files(files: DataFrame, root: SharedPath) -> None:
    spark = files.sparkSession
    root.make_folder()
    # Write cost depends on file count rather than size, so balance the partitions by row count.
    run_for_effect(
        files.repartition(spark.sparkContext.defaultParallelism),
        partial(_replace_files, root.uri()),
    )


def _replace_files(root_uri: str, files: Iterator[dict]) -> None:
    """Write each file to a hidden temporary path and rename it, so readers never see a partial file."""
    file_system, root = arrow_fs.FileSystem.from_uri(root_uri)
    for file in files:
        target_path = f"{root}/{file['path']}"
        parent_dir = target_path.rpartition("/")[0]
        temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
        file_system.create_dir(parent_dir)
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(file["text"].encode())
        file_system.move(temp_path, target_path)
