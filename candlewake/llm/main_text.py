"""Extract the main text of web pages using per-host wrapper induction.

Pages are shuffled once, by host. Large hosts are salted across tasks, and each task processes its pages in
cohorts of bounded size. A wrapper is induced from all pages in a cohort and then applied to each of them.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)

from candlewake.llm.page_trees import parse
from candlewake.llm.wrappers import extract_articles
from candlewake.session import materialize

_RESULT_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())]
)
# Only hosts with more than 1 / _MAX_SPLIT_HOSTS of all pages are salted, which bounds the broadcast table.
_MAX_SPLIT_HOSTS = 100_000
_COHORT_BYTES = 16 * 1024 * 1024
_PAGES_PER_BATCH = 256


def extract_main_text(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Return `page_id`, `url` and the article `text` extracted from `html` for every row of `pages`.

    The text is the article's blocks in page order, joined by line breaks. Character references are decoded,
    and whitespace within a block is collapsed to one space.

    Null or empty HTML yields empty text, and long or malformed pages are parsed in full. Pages without a host
    are treated as one site. If a host has only one distinct page, extraction uses that page's own layout.
    Duplicate rows each get a result. Other columns are ignored, and empty input returns no rows.
    """
    host = lower(
        regexp_extract(
            coalesce("url", lit("")), r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
        )
    )
    keyed = pages.select(
        col("page_id").cast("long"), "url", "html", xxhash64(host).alias("host")
    )
    host_counts = materialize(keyed.groupBy("host").count())
    pages_per_salt = max(
        cohort_pages,
        (host_counts.agg(F.sum("count")).first()[0] or 0) // _MAX_SPLIT_HOSTS + 1,
    )
    large_hosts = host_counts.select(
        "host", expr(f"count div {pages_per_salt} AS parts")
    ).where("parts > 1")

    row_hash = xxhash64("page_id", "url", "html")
    salt = pmod(row_hash, coalesce("parts", lit(1)))
    salted = keyed.join(broadcast(large_hosts), "host", "left").withColumn("part", salt)
    ordered = (
        salted.drop("parts")
        .repartition("host", "part")
        .sortWithinPartitions("host", "part", row_hash)
    )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = []
        for _, group in groupby(_rows(batches), itemgetter("host", "part")):
            for cohort in _iter_cohorts(group, cohort_pages):
                texts = extract_articles(
                    [parse(page.pop("html") or "") for page in cohort]
                )
                results += [page | {"text": text} for page, text in zip(cohort, texts)]
                if len(results) >= _PAGES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)
                    results = []
        yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)

    return ordered.mapInArrow(extract_batches, "page_id long, url string, text string")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _PAGES_PER_BATCH):
            yield from batch.slice(offset, _PAGES_PER_BATCH).to_pylist()


def _iter_cohorts(pages: Iterable[dict], cohort_pages: int) -> Iterator[list[dict]]:
    """Yield half the buffer whenever it holds enough for two cohorts, to avoid a small final cohort."""
    buffer, buffer_size = [], 0
    for page in pages:
        buffer.append(page)
        buffer_size += len(page["html"] or "")
        if len(buffer) >= 2 * cohort_pages or buffer_size >= 2 * _COHORT_BYTES:
            cohort, buffer = buffer[: len(buffer) // 2], buffer[len(buffer) // 2 :]
            buffer_size = sum(len(page["html"] or "") for page in buffer)
            yield cohort
    yield buffer
