"""Line-level deduplication across documents, backed by an incrementally built index.

The index is organized like an LSM tree: levels of runs, each a Parquet table bucketed and sorted by line hash.
A batch is sort-merge anti-joined against every run to drop redundant rows, and the rest is written as a new
level-0 run. When a level is full, its runs are compacted into one run on the next level. All runs use the same
bucketing, so the anti-joins shuffle only the batch. The index stores only a few rows per line, regardless of
how many documents contain it.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    get,
    length,
    lit,
    md5,
    posexplode_outer,
    row_number,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
)

from candlewake.files import SharedPath
from candlewake.llm.documents import WHITE_SPACE, row_key, text_or_empty
from candlewake.operators.joins import skew_join
from candlewake.session import Scratch, create_empty_df, create_scratch_dir

# `holder` is the id of a document containing the line. `place` is its 1-based rank in descending id order.
_RUN_COLUMNS = "line_hash binary, holder bigint, place int"
_RUN_NAME_PATTERN = re.compile(
    r"level-(\d+)-batches-(\d+)-(\d+)-buckets-(\d+)(?:-retry-(\d+))?"
)
_NO_ID = -(2**63)


class Run(NamedTuple):
    """A sorted run covering batches `first` through `last`. `retry` is the number of failed write attempts."""

    level: int
    first: int
    last: int
    buckets: int
    retry: int = 0

    @property
    def name(self) -> str:
        suffix = f"-retry-{self.retry}" if self.retry else ""
        return f"level-{self.level}-batches-{self.first}-{self.last}-buckets-{self.buckets}{suffix}"


class LineIndex:
    """An index from each line to the `min_docs` largest ids of the documents containing it.

    Batches can be added in any order, and adding a batch is idempotent. A run becomes visible once Spark writes
    its `_SUCCESS` marker, and a failed write is retried in a new directory. Nothing at `location` is ever
    overwritten or deleted. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        min_docs: int = 3,
        runs_per_level: int = 4,
        buckets: int | None = None,
    ) -> None:
        self._spark = spark
        self._folder = SharedPath(spark, location)
        self._min_docs = min_docs
        self._runs_per_level = runs_per_level
        self._folder.make_folder()
        bucket_counts = [run.buckets for run in self.runs()]
        self._buckets = buckets or max(
            bucket_counts, default=int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        committed = [
            run
            for run in self._written()
            if (self._folder / run.name / "_SUCCESS").exists()
        ]
        active = []
        for run in sorted(committed, key=lambda run: (run.first, -run.last)):
            if not active or run.first > active[-1].last:
                active.append(run)
        return active

    def obsolete_folders(self) -> list[str]:
        """List directories of superseded runs and failed writes, safe to delete while no job is using the index."""
        return sorted(
            str(self._folder / run.name)
            for run in set(self._written()) - set(self.runs())
        )

    def add(self, occurrences: DataFrame) -> None:
        """Add one batch of `extract_line_occurrences` output to the index."""
        runs = self.runs()
        batch_id = runs[-1].last + 1 if runs else 0
        with self._tables() as register_table:
            new_rows = self._leading(
                occurrences.select("line_hash", "holder").distinct()
            )
            for run in runs:
                existing = self._spark.table(register_table(run)).toDF(
                    "known_hash", "known_holder", "known_place"
                )
                below_cutoff = (col("known_place") == self._min_docs) & (
                    col("known_holder") > col("holder")
                )
                is_redundant = below_cutoff | (col("known_holder") == col("holder"))
                same_line = col("line_hash") == col("known_hash")
                new_rows = new_rows.join(
                    existing.hint("merge"), same_line & is_redundant, "left_anti"
                )
            self._write(new_rows, register_table(self._new_run(0, batch_id, batch_id)))
        self.compact()

    def compact(self) -> None:
        """Repeatedly merge the newest runs into the next level while they fill their current level."""
        while (
            len(runs := self.runs()[-self._runs_per_level :])
            == self._runs_per_level
            > 1
        ):
            if runs[0].level != runs[-1].level:
                return
            with self._tables() as register_table:
                merged_run = self._new_run(
                    runs[0].level + 1, runs[0].first, runs[-1].last
                )
                self._write(self._leading(self._read(runs)), register_table(merged_run))

    def shared_lines(self) -> DataFrame:
        """Return `line_hash` and `keeper` (the largest document id) for lines in at least `min_docs` documents."""
        aggregations = F.max("holder").alias("keeper"), count("*").alias("holders")
        lines = self._read(self.runs()).groupBy("line_hash").agg(*aggregations)
        return lines.where(col("holders") >= self._min_docs).drop("holders")

    def _written(self) -> list[Run]:
        """List every run that has a directory, committed or not. Unrelated files and directories are ignored."""
        matches = map(_RUN_NAME_PATTERN.fullmatch, self._folder.list_names())
        return [Run(*map(int, match.groups("0"))) for match in matches if match]

    def _new_run(self, level: int, first_batch: int, last_batch: int) -> Run:
        run = Run(level, first_batch, last_batch, self._buckets)
        while (self._folder / run.name).exists():
            run = run._replace(retry=run.retry + 1)
        return run

    def _leading(self, df: DataFrame) -> DataFrame:
        """Keep the top `min_docs` ids per line. Spark also applies this limit per task, before the shuffle."""
        rank = row_number().over(
            Window.partitionBy("line_hash").orderBy(desc("holder"))
        )
        return df.withColumn("place", rank).where(col("place") <= self._min_docs)

    def _read(self, runs: list[Run]) -> DataFrame:
        if not runs:
            return create_empty_df(self._spark, _RUN_COLUMNS)
        return self._spark.read.schema(_RUN_COLUMNS).parquet(
            *(str(self._folder / run.name) for run in runs)
        )

    def _write(self, df: DataFrame, table_name: str) -> None:
        df.repartition(self._buckets, "line_hash").write.insertInto(table_name)

    @contextmanager
    def _tables(self) -> Iterator[Callable[[Run], str]]:
        """Yield a function that temporarily registers a run as a table, as Spark reads bucketing from the catalog."""
        table_names = []

        def register_table(run: Run) -> str:
            table_names.append(f"line_run_{uuid.uuid4().hex}")
            location = (
                str(self._folder / run.name).replace("\\", "\\\\").replace("'", "\\'")
            )
            self._spark.sql(
                f"CREATE TABLE {table_names[-1]} ({_RUN_COLUMNS}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return table_names[-1]

        try:
            yield register_table
        finally:
            for name in table_names:
                self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 3, min_length: int = 20, batches: int = 3
) -> DataFrame:
    """Deduplicate lines found in at least `min_docs` documents, keeping each only in the one with the largest id.

    Lines are compared after trimming whitespace and lowercasing A-Z. Lines shorter than `min_length` code
    points after trimming are always kept. The input is added to a new index in `batches` id ranges, in
    descending order so that existing runs prune as many rows as possible. Returns `doc_id`, the remaining
    `text`, `n_lines` (before dropping) and `n_dropped` for every input row.

    A null or empty text counts as one empty line, and texts are never truncated. Rows with the same id count
    as one document, as do all rows with a null id, which rank below every other id. Other columns are
    ignored, and empty input produces no rows.
    """
    spark = docs.sparkSession
    index = LineIndex(
        spark, create_scratch_dir(spark, "lines"), min_docs, runs_per_level=2
    )
    with Scratch(spark) as scratch:
        occurrences = scratch.table(extract_line_occurrences(docs, min_length))
        min_id, max_id = (
            occurrences.agg(F.min("key.doc_id"), F.max("key.doc_id")).fillna(0).first()
        )
        for batch in reversed(range(batches)):
            low, high = (
                min_id + (max_id - min_id + 1) * boundary // batches
                for boundary in (batch, batch + 1)
            )
            index.add(
                occurrences.where(
                    col("holder").between(
                        low if batch else _NO_ID, max(high - 1, _NO_ID)
                    )
                )
            )
        return remove_shared_lines(docs, occurrences, index.shared_lines())


def extract_line_occurrences(docs: DataFrame, min_length: int = 20) -> DataFrame:
    """Return `key, holder, line_number, line_hash` for each line whose trimmed length is at least `min_length`."""
    lines = docs.select(row_key().alias("key"), _lines().alias("lines"))
    lines = lines.select("key", posexplode_outer("lines").alias("line_number", "line"))
    trimmed = btrim("line", lit(WHITE_SPACE))
    line_hash = unhex(md5(translate(trimmed, ascii_uppercase, ascii_lowercase))).alias(
        "line_hash"
    )
    doc_id = coalesce("key.doc_id", lit(_NO_ID)).alias("holder")
    return lines.where(length(trimmed) >= min_length).select(
        "key", doc_id, "line_number", line_hash
    )


def remove_shared_lines(
    docs: DataFrame, occurrences: DataFrame, shared_lines: DataFrame
) -> DataFrame:
    """Remove each of an index's `shared_lines` from every document except its `keeper`.

    `occurrences` is the output of `extract_line_occurrences` for `docs`, which need not be in the index.
    """
    scratch = Scratch(docs.sparkSession)
    duplicates = skew_join(
        occurrences, scratch.join_side(shared_lines), ["line_hash"]
    ).where("holder != keeper")
    lines_to_drop = scratch.join_side(
        duplicates.groupBy("key").agg(collect_set("line_number").alias("dropped"))
    )

    texts = skew_join(
        docs.select("doc_id", "text", row_key().alias("key")),
        lines_to_drop,
        ["key"],
        "left",
    )
    doc_lines = texts.select(
        "doc_id", _lines().alias("lines"), coalesce("dropped", array()).alias("dropped")
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return doc_lines.select(
        "doc_id",
        array_join(transform(retained_indices, lambda i: get("lines", i)), "\n").alias(
            "text"
        ),
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
    )


def _lines() -> Column:
    return split(text_or_empty(), "\n")
