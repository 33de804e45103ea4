"""Read the physical lines of the CSV files under a folder. Only LF and CRLF count as line terminators."""

import math
from collections.abc import Iterable, Iterator
from copy import copy
from functools import partial
from io import BufferedReader
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    decode,
    encode,
    expr,
    is_valid_utf8,
    left,
    length,
    lit,
    monotonically_increasing_id,
    substr,
    substring_index,
    transform,
    when,
)

from candlewake.catalog import sql_string
from candlewake.files import SharedPath
from candlewake.functions.symbols import escape_name, relative_path_sql
from candlewake.operators.recurrences import batches_by_key
from candlewake.operators.universe import distinct_symbols
from candlewake.session import create_empty_df

LISTING_OPTIONS = {
    "pathGlobFilter": "*.csv",
    "recursiveFileLookup": "true",
    # Hadoop's checksummed local file system cannot open file names containing a colon, as used by crypto pairs.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
LINE_OPTIONS = LISTING_OPTIONS | {"lineSep": "\n"}
# By default a stream skips files over a week older than its newest file, which can miss moved or restored files.
STREAM_OPTIONS = {"maxFileAge": "3650000d"}

_LINES_SCHEMA = "uri string, file string, block bigint, text string"
_BLOCK_BYTES = 16 * 1024 * 1024
# Above this file size an input split may hold millions of lines, so it is divided into blocks of _BLOCK_LINES.
_LONG_FILE_BYTES = 4 * 1024 * 1024
_BLOCK_LINES = 50_000
# Spark's default number of small files per task, and a low estimate of bytes per line. Used only for task sizing.
_TASK_FILES, _LINE_BYTES = 32, 32
_BYTE_ORDER_MARK = "\ufeff"
# Maximum number of symbols to push down as a file name filter, which lets the scan skip all other files.
_MAX_FILE_FILTER_SYMBOLS = 10_000


class CsvFolder:
    """A point-in-time listing of a folder's CSV files. A missing folder is treated as empty."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = SharedPath(spark, folder)
        self._scan = None
        self._hidden = []
        self._names = None
        if self._folder.exists():
            self._folder.require_readable_names()
            self._scan = spark.read.options(**LINE_OPTIONS).text(str(self._folder))
            self._hidden = list_hidden_series(self._folder)

    def file_at(self, uri: str) -> Column:
        """Convert the file URI in column `uri` to a path relative to this folder."""
        return expr(relative_path_sql(str(self._folder), uri))

    def files(self) -> DataFrame:
        """Return the relative path of each `file`, including empty files, which Spark lists but never scans."""
        if self._scan is None:
            return create_empty_df(self._spark, "file string")
        files = _input_files(self._scan).select(self.file_at("value").alias("file"))
        return files.union(self._as_files(self._hidden)) if self._hidden else files

    def opening(self, symbols: DataFrame | None) -> "CsvFolder":
        """Return a copy that reads only the files for `symbols`, if there are few enough for file pruning."""
        pruned = copy(self)
        if symbols is not None and self._scan is not None:
            pruned._names = _candidate_file_names(symbols)
        return pruned

    def lines(
        self, symbols: DataFrame | None = None, skip_short_files: bool = False
    ) -> DataFrame:
        """Return `uri, file, block, text` for each line. A block is a run of consecutive lines read by one task.

        Block IDs start at 0 and increase within each file.
        If there are few enough `symbols` for file pruning, only their files are opened.
        """
        if self._scan is None:
            return create_empty_df(self._spark, _LINES_SCHEMA)
        names = self.opening(symbols)._names
        scan = _filter_by_file_name(self._scan, names)
        hidden = [name for name in self._hidden if names is None or name in names]
        lines = self._in_short_blocks(
            _with_file_metadata(scan.where(_is_large_file()), self._folder)
        )
        if not skip_short_files:
            lines = _with_file_metadata(
                scan.where(~_is_large_file()), self._folder
            ).unionByName(lines)
        read_hidden = partial(_read_hidden_files, self._folder.uri())
        return (
            lines.unionByName(
                self._as_files(hidden).mapInArrow(read_hidden, _LINES_SCHEMA)
            )
            if hidden
            else lines
        )

    def short_files(self) -> tuple[DataFrame, int]:
        """Return `file, content` for files small enough to read whole, and their estimated total line count.

        Empty files and files that Spark treats as hidden are excluded.
        """
        if self._scan is None:
            return create_empty_df(self._spark, "file string, content string"), 0
        wholetext_df = self._spark.read.options(**LISTING_OPTIONS).text(
            str(self._folder), wholetext=True
        )
        files = _with_file_metadata(
            _filter_by_file_name(wholetext_df, self._names).where(~_is_large_file()),
            self._folder,
        )
        num_files = min(
            len(wholetext_df._jdf.inputFiles()),
            math.inf if self._names is None else len(self._names),
        )
        num_partitions = max(
            math.ceil(num_files / _TASK_FILES),
            self._spark.sparkContext.defaultParallelism,
        )
        # Spark only strips the byte order mark when reading line by line.
        text = col("text")
        content = when(
            text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
        ).otherwise(text)
        contents = files.where(~text.isin("", _BYTE_ORDER_MARK)).select(
            "file", content.alias("content")
        )
        return (
            contents.coalesce(num_partitions),
            min(self._folder.size(), num_files * _LONG_FILE_BYTES) // _LINE_BYTES,
        )

    def _in_short_blocks(self, lines: DataFrame) -> DataFrame:
        chunked_df = lines.drop("file").mapInArrow(
            _split_into_blocks, "uri string, block bigint, text string"
        )
        return chunked_df.withColumn("file", self.file_at("uri"))

    def _as_files(self, names: list[str]) -> DataFrame:
        return self._spark.createDataFrame(pa.table({"file": names}))


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each new file's lines with the schema of `CsvFolder.lines`, regardless of modification time."""
    path = SharedPath(spark, folder)
    return _with_file_metadata(
        spark.readStream.options(**LINE_OPTIONS, **STREAM_OPTIONS).text(str(path)), path
    )


def with_line_order(lines: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Return the lines with `line_id` added and trailing CRs stripped, plus a window that orders each block.

    `lines` must come directly from a scan so that the IDs follow file order.
    """
    indexed_df = lines.withColumns(
        {
            "text": _strip_carriage_return(col("text")),
            "line_id": monotonically_increasing_id(),
        }
    )
    return indexed_df, Window.partitionBy("uri", "block").orderBy("line_id")


def first_line(content: Column) -> Column:
    return _strip_carriage_return(substring_index(content, "\n", 1))


def split_lines(content: Column) -> Column:
    """Split file content into lines. A trailing newline produces a final empty line."""
    # split() would replace invalid UTF-8 bytes. Latin-1 maps every byte to a character, so a round trip preserves them.
    latin1_lines = F.split(decode(content.cast("binary"), "ISO-8859-1"), "\n")
    raw_lines = transform(
        latin1_lines, lambda line: encode(line, "ISO-8859-1").cast("string")
    )
    return transform(
        when(is_valid_utf8(content), F.split(content, "\n")).otherwise(raw_lines),
        _strip_carriage_return,
    )


def list_hidden_series(folder: SharedPath) -> list[str]:
    """List the CSV files whose names start with "_" or ".", which Spark's built-in readers silently skip."""
    return folder.list_names("[_.]*.csv")


def require_visible_series(folder: SharedPath) -> None:
    """Raise if a reader that relies only on Spark's file listing would miss a series."""
    folder.require_readable_names()
    if hidden := list_hidden_series(folder):
        raise RuntimeError(
            f"Spark cannot list {', '.join(sorted(hidden))} in {folder}; put a % before each such name"
        )


def _candidate_file_names(symbols: DataFrame) -> set[str] | None:
    """Return the escaped and unescaped file names for `symbols`, or None if there are too many to filter on."""
    name_variants = (
        distinct_symbols(symbols).dropna().select("symbol", escape_name("symbol"))
    )
    rows = name_variants.limit(_MAX_FILE_FILTER_SYMBOLS + 1).collect()
    return (
        {f"{name}.csv" for row in rows for name in row}
        if len(rows) <= _MAX_FILE_FILTER_SYMBOLS
        else None
    )


def _filter_by_file_name(scan: DataFrame, names: set[str] | None) -> DataFrame:
    if names is None:
        return scan
    names_sql = ", ".join(map(sql_string, sorted(names))) or "NULL"
    return scan.where(
        f"url_decode(replace(_metadata.file_name, '+', '%2B')) IN ({names_sql})"
    )


def _is_large_file() -> Column:
    return col("_metadata.file_size") > _LONG_FILE_BYTES


def _input_files(scan: DataFrame) -> DataFrame:
    """Return `scan.inputFiles()` as a DataFrame with a `value` column, without copying the list to Python."""
    spark = scan.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(spark._jsparkSession.createDataset(uris, encoder).toDF(), spark)


def _with_file_metadata(scan: DataFrame, folder: SharedPath) -> DataFrame:
    file_expr = f"{relative_path_sql(str(folder))} AS file"
    return scan.selectExpr(
        "_metadata.file_path AS uri",
        file_expr,
        "_metadata.file_block_start AS block",
        "value AS text",
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divide each input split into blocks, numbered from the split's starting byte offset.

    A split has fewer blocks than bytes, so its block IDs never overlap those of the next split.
    """
    for split in batches_by_key(batches, ["uri", "block"]):
        row_offset = 0
        for batch in split:
            block_ids = (
                batch["block"].to_numpy()
                + np.arange(row_offset, row_offset + batch.num_rows) // _BLOCK_LINES
            )
            yield pa.record_batch(
                {"uri": batch["uri"], "block": block_ids, "text": batch["text"]}
            )
            row_offset += batch.num_rows


def _read_hidden_files(
    folder_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = arrow_fs.FileSystem.from_uri(folder_uri)
    for name in (name for batch in batches for name in batch["file"].to_pylist()):
        with BufferedReader(file_system.open_input_file(f"{folder}/{name}")) as stream:
            byte_offset = 0
            while lines := stream.readlines(_BLOCK_BYTES):
                texts = [
                    line.removesuffix(b"\n").decode("utf-8-sig", "replace")
                    for line in lines
                ]
                metadata = {
                    "uri": f"{folder_uri}/{quote(name)}",
                    "file": name,
                    "block": byte_offset,
                }
                yield pa.record_batch(
                    {key: [value] * len(texts) for key, value in metadata.items()}
                    | {"text": texts}
                )
                byte_offset += sum(map(len, lines))
