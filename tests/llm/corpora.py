"""Builders for small document tables. All texts in these tests are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

_SYLLABLES = "ba ke li mo nu pra sti to ve wu é ßa".split()
# Names that collide with the operators' internal columns, plus one that needs quoting.
_CONFLICTING_COLUMNS = "key row rank kept size score label shard order document hash lot node weight length offset a.b".split()


def prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def documents(spark: SparkSession, entries: Iterable[tuple]) -> DataFrame:
    """Build documents from `(doc_id, text)` or `(doc_id, text, source)`, adding columns with conflicting names."""
    rows = [
        (doc_id, text, text and "en", *(source or ["web"]), text and len(text) or None)
        for doc_id, text, *source in entries
    ]
    docs = create_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )
    return docs.withColumns(
        {name: lit(f"extra {name}") for name in _CONFLICTING_COLUMNS}
    ).repartition(3)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


LONG_TEXT = "\n".join(prose(seed, 100) for seed in range(1000, 3500))

# Covers nulls in every column, empty and very long texts, a duplicate row, and duplicate or null ids.
EDGE_CASE_ROWS = [
    (9001, None, None),
    (9002, "", "web"),
    (9003, " \t\r\n\v\f", "web"),
    (9004, "no break 😀 İ\x00\x1c\x85 ſ", "é"),
    (9005, LONG_TEXT, "web"),
    *[(9006, prose(9006, 40), "web")] * 2,
    (9007, prose(9007, 40), "web"),
    (9007, prose(9008, 40), None),
    (None, prose(9007, 40), "web"),
    (None, prose(9009, 40), "web"),
    (-(2**62), "one", "web"),
]
