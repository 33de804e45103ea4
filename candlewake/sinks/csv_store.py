"""CSV sink that writes each symbol's series to `SYMBOL.csv`.

Spark's writer cannot set output file names. Instead, Spark formats and sorts the lines, and tasks stream them
to part files, in parallel for long series. The parts are then concatenated and published with a single rename.
The file system must support rename, and a store does not support concurrent writers.
"""

import shutil
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    sort_array,
    struct,
    when,
)

from candlewake.files import OwnedFolder, SharedPath
from candlewake.functions.numbers import nan_to_null
from candlewake.functions.symbols import escape_name
from candlewake.functions.times import format_time
from candlewake.operators.recurrences import map_segments
from candlewake.operators.segments import SEGMENT, SegmentedSeries
from candlewake.schemas import OHLCV
from candlewake.session import materialized
from candlewake.sinks.documents import run_for_effect
from candlewake.sources.csv_files import HEADER
from candlewake.sources.csv_lines import list_hidden_series


def write_csv_series(
    bars: DataFrame, folder: str, symbols: DataFrame | None = None
) -> None:
    """Atomically replace the CSV file of each symbol in `bars`, leaving other files untouched.

    Lines are ordered by `ts` (nulls last), then by `seq`. Any `symbols` without bars get a
    header-only file.
    """
    spark = bars.sparkSession
    store = SharedPath(spark, folder)
    staging_dir = OwnedFolder(spark, folder, "_staging")
    try:
        # Preserve the names of externally written files, even where a new file's name would be escaped.
        raw_name = concat("symbol", lit(".csv"))
        escaped_name = concat(
            escape_name("symbol", store.opens_unicode_names()), lit(".csv")
        )
        file_name = (
            when(raw_name.isin(list_hidden_series(store)), raw_name)
            .otherwise(escaped_name)
            .alias("name")
        )
        # Materialize so that all parts are written before any file is replaced, and retries cannot restage them.
        with materialized(
            spark,
            _stage_series(bars, symbols, staging_dir.uri()).select(file_name, "parts"),
        ) as staged:
            repartitioned_df = staged.repartition(spark.sparkContext.defaultParallelism)
            run_for_effect(repartitioned_df, partial(_publish_series, store.uri()))
    finally:
        staging_dir.remove()


def _stage_series(
    bars: DataFrame, symbols: DataFrame | None, staging_uri: str
) -> DataFrame:
    """Write each segment to its own part file, and return each symbol's ordered file paths as `parts`."""
    fields = [format_time("ts"), *[nan_to_null(name).cast("string") for name in OHLCV]]
    line = concat(
        concat_ws(",", *[coalesce(field, lit("")) for field in fields]), lit("\n")
    )
    lines = bars.select(
        "symbol", col("ts").isNull().alias("untimed"), "ts", "seq", line.alias("line")
    )
    if symbols is not None:
        placeholders = symbols.select("symbol", lit("").alias("line")).distinct()
        lines = lines.unionByName(placeholders, allowMissingColumns=True)

    series = SegmentedSeries(lines, ["symbol"], ["untimed", "ts", "seq"])
    schema = f"symbol string, {SEGMENT} int, path string"
    parts = map_segments(
        series, series.own_rows(series.rows), partial(_write_part, staging_uri), schema
    )
    sorted_paths = sort_array(collect_list(struct(SEGMENT, "path")), asc=False)["path"]
    return parts.groupBy("symbol").agg(sorted_paths.alias("parts"))


def _write_part(
    staging_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Table]:
    file_system, staging_dir = arrow_fs.FileSystem.from_uri(staging_uri)
    path = f"{staging_dir}/{uuid.uuid4().hex}"
    with file_system.open_output_stream(path) as part_file:
        for batch in batches:
            part_file.write(
                "".join(batch["line"].to_numpy(zero_copy_only=False)).encode()
            )
    yield pa.table(
        {
            "symbol": batch["symbol"].take([0]),
            SEGMENT: batch[SEGMENT].take([0]),
            "path": [path],
        }
    )


def _publish_series(store_uri: str, staged: Iterator[dict]) -> None:
    """Concatenate each series' parts and move the result into the store. Parts are kept, so retries are idempotent."""
    file_system, folder = arrow_fs.FileSystem.from_uri(store_uri)
    for series in staged:
        file_system.move(
            _concat_parts(file_system, series["parts"]), f"{folder}/{series['name']}"
        )


def _concat_parts(file_system: arrow_fs.FileSystem, part_paths: list[str]) -> str:
    temp_path = f"{part_paths[0]}-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as output_file:
        output_file.write((",".join(HEADER) + "\n").encode())
        for path in part_paths:
            with file_system.open_input_stream(path) as part_file:
                shutil.copyfileobj(part_file, output_file)
    return temp_path
