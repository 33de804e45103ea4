"""Readers for a folder with one CSV series per symbol.

There are two readers because consumers make different schema assumptions. Jobs resolve columns by name
from each file's header. The SQL views and the file stream resolve them by position against a fixed schema.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    first,
    from_csv,
    get,
    lit,
    min_by,
    posexplode,
    row_number,
    struct,
    transform,
    trim,
    zeroifnull,
)

from candlewake.functions.cells import first_index, split_csv_line
from candlewake.functions.numbers import parse_number
from candlewake.functions.symbols import symbol_from_path_sql
from candlewake.functions.times import parse_plain_time, parse_utc_time
from candlewake.operators.selection import with_column_no_pushdown
from candlewake.operators.spreading import repartition_by_key
from candlewake.operators.universe import distinct_symbols, filter_to_symbols
from candlewake.schemas import OHLCV
from candlewake.session import materialize
from candlewake.sources.csv_lines import (
    CsvFolder,
    first_line,
    with_line_order,
    split_lines,
)

HEADER = ("time", *OHLCV)

# Read cells as strings and cast them later, so one malformed cell does not invalidate the whole row.
TEXT_SCHEMA = ", ".join(f"`{name}` string" for name in HEADER)


def read_all_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Read every CSV file under `folder` using `parse_prices_by_position`."""
    return parse_prices_by_position(CsvFolder(spark, folder).lines())


def parse_prices_by_position(lines: DataFrame) -> DataFrame:
    """Parse lines into typed bars by column position, always skipping the first line of each file.

    Lines without a plain date or datetime are dropped. `symbol` is null for files in subfolders.
    """
    lines, block_window = with_line_order(lines)
    data_lines = lines.withColumn("line", row_number().over(block_window)).where(
        "block > 0 OR line > 1"
    )
    parsed_df = with_column_no_pushdown(
        data_lines, "cells", from_csv("text", TEXT_SCHEMA, {"escape": '"'})
    )
    valid_df = with_column_no_pushdown(
        parsed_df, "ts", parse_plain_time("cells.time")
    ).where(col("ts").isNotNull())
    numeric_cols = [parse_number(f"cells.{name}").alias(name) for name in OHLCV]
    return valid_df.select(
        expr(symbol_from_path_sql("file")).alias("symbol"), "ts", *numeric_cols
    )


def read_series(spark: SparkSession, folder: str, symbols: DataFrame) -> DataFrame:
    """Read bars with their `symbol` and `row_no`. Missing files and files without a time header yield no rows."""
    return (
        CsvScan(spark, folder, symbols)
        .rows(needing=["time"])
        .select("symbol", "row_no", "ts", *OHLCV)
    )


class CsvScan:
    """Reads a CSV store by header name and converts timestamps to UTC. A missing store is treated as empty.

    Small files are read whole, giving the header and line numbers in one pass. Large files are read in
    parallel, so a first pass finds their headers and counts the lines per block. Lines are not materialized,
    so a job must persist any data it needs before overwriting the source files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, symbols: DataFrame | None = None
    ) -> None:
        self._folder = CsvFolder(spark, folder).opening(symbols)
        self._symbols = symbols
        small_files, self._short_line_count = self._folder.short_files()
        self._short_files = small_files.withColumn(
            "header", _parse_header(first_line(col("content")))
        )
        self._lines, self._in_block = with_line_order(
            self._folder.lines(skip_short_files=True).drop("file")
        )
        self._blocks = materialize(self._describe_blocks())
        self._line_count = self._blocks.agg(F.sum("lines")).first()[0] or 0

    def files(self) -> DataFrame:
        """Eagerly read `symbol, header` for every series. An empty file has an empty header array."""
        headers = self._short_files.select("file", "header")
        if self._line_count:
            headers = headers.union(
                self._blocks.where(col("lines_before") == 0).select("file", "header")
            )
        files_df = self._requested(self._folder.files()).join(headers, "file", "left")
        return materialize(
            files_df.select("symbol", coalesce("header", array()).alias("header"))
        )

    def lacking(self, *headers: str) -> DataFrame:
        """Return the symbols whose file is empty or is missing any of `headers`."""
        return self.files().where(~_has_headers(list(headers))).select("symbol")

    def rows(
        self,
        number: Callable[[Column], Column] = parse_number,
        needing: list[str] | None = None,
    ) -> DataFrame:
        """Parse each non-blank data line into a bar. Missing or malformed cells become null.

        `line_no` is the physical line number in the file and `row_no` the data row number. `file` and
        `text` hold the source file and raw line. `number` parses a cell as a double. Files missing any
        of the headers in `needing` are skipped.
        """

        def get_cell(name: str) -> Column:
            return get("cells", col("layout")[name])

        lines = self._rows_of_short_files(needing)
        if self._line_count:
            lines = lines.unionByName(self._rows_of_blocks(needing))
        lines = lines.withColumn("cells", split_csv_line(col("text")))
        numeric_cols = [number(get_cell(name)).alias(name) for name in OHLCV]
        parsed_df = with_column_no_pushdown(
            lines,
            "bar",
            struct(parse_utc_time(get_cell("time")).alias("ts"), *numeric_cols),
        )
        return parsed_df.select("symbol", "file", "line_no", "row_no", "text", "bar.*")

    def _rows_of_short_files(self, needing: list[str] | None) -> DataFrame:
        files = _with_column_positions(
            repartition_by_key(
                _with_symbol(self._short_files), self._short_line_count, "symbol"
            ),
            needing,
        )
        if self._symbols is not None:
            # Each file is one row, so there is no skew. Both sides are co-partitioned, so the join adds no shuffle.
            files = files.join(
                distinct_symbols(
                    repartition_by_key(self._symbols, self._short_line_count, "symbol")
                ),
                "symbol",
            )

        def with_line_number(text: Column, index: Column) -> Column:
            return struct(
                (index + 1).cast("bigint").alias("line_no"), text.alias("text")
            )

        lines = transform(split_lines(col("content")), with_line_number)
        data_lines = F.filter(
            lines, lambda line: _is_non_blank(line["text"]) & (line["line_no"] > 1)
        )
        exploded_df = files.select(
            "symbol", "file", "layout", posexplode(data_lines).alias("index", "line")
        )
        return exploded_df.select(
            "symbol",
            "file",
            "layout",
            "line.*",
            (col("index") + 1).cast("bigint").alias("row_no"),
        )

    def _rows_of_blocks(self, needing: list[str] | None) -> DataFrame:
        is_data_row = _is_non_blank("text") & (col("line_no") > 1)
        cumulative_window = self._in_block.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            repartition_by_key(self._lines, self._line_count, "uri", "block")
            .join(_with_column_positions(self._blocks, needing), ["uri", "block"])
            .withColumn(
                "line_no", col("lines_before") + row_number().over(self._in_block)
            )
            .withColumn(
                "row_no",
                col("rows_before") + count_if(is_data_row).over(cumulative_window),
            )
            .where(is_data_row)
            .select("symbol", "file", "layout", "line_no", "text", "row_no")
        )

    def _requested(self, df: DataFrame) -> DataFrame:
        """Derive `symbol` from `file` and filter to the requested symbols."""
        df = _with_symbol(df)
        return df if self._symbols is None else filter_to_symbols(df, self._symbols)

    def _describe_blocks(self) -> DataFrame:
        """Compute each block's symbol, file header, and line and row offsets within its file."""
        blocks = self._lines.groupBy("uri", "block").agg(
            min_by("text", "line_id").alias("first_text"),
            count("*").alias("lines"),
            count_if(_is_non_blank("text")).alias("filled_lines"),
            # collect_set makes Spark hash-aggregate a task's few blocks instead of sorting all their lines.
            collect_set(col("block") == 0)[0].alias("is_first"),
        )
        file_window = Window.partitionBy("uri").orderBy("block")
        preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
        header_lines = (col("is_first") & _is_non_blank("first_text")).cast("int")
        metadata_cols = {
            "header": _parse_header(first("first_text").over(file_window)),
            "lines_before": zeroifnull(F.sum("lines").over(preceding_window)),
            "rows_before": zeroifnull(
                F.sum(col("filled_lines") - header_lines).over(preceding_window)
            ),
        }
        requested_blocks = self._requested(
            blocks.withColumn("file", self._folder.file_at("uri"))
        )
        return requested_blocks.withColumns(metadata_cols).drop(
            "first_text", "filled_lines", "is_first"
        )


def _with_symbol(df: DataFrame) -> DataFrame:
    """Derive `symbol` from `file`, dropping rows whose path does not map to a symbol."""
    return with_column_no_pushdown(
        df, "symbol", expr(symbol_from_path_sql("file"))
    ).where(col("symbol").isNotNull())


def _parse_header(line: Column) -> Column:
    return transform(split_csv_line(line), lambda name: trim(name))


def _with_column_positions(files: DataFrame, needing: list[str] | None) -> DataFrame:
    """Keep rows whose `header` contains all of `needing`, and add a `layout` struct of column positions."""
    layout = struct(*[first_index(col("header"), name).alias(name) for name in HEADER])
    return (files.where(_has_headers(needing)) if needing else files).withColumn(
        "layout", layout
    )


def _has_headers(headers: list[str]) -> Column:
    return array_size(array_except(lit(headers), "header")) == 0


def _is_non_blank(text: Column | str) -> Column:
    return trim(text) != ""
