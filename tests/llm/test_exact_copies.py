import hashlib
import re
from collections import defaultdict

import pytest

from candlewake.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from tests.builders import collect_sorted_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, sort_rows

VARIANTS = [
    "a b",
    "a \t\n b",
    "a\vb",
    "a  b",
    " a b",
    "\n\na b",
    "a b ",
    "A b",
    "a b",
    LONG_TEXT + ".",
    LONG_TEXT,
]
ENTRIES = [
    *enumerate(VARIANTS),
    *[(doc_id, "popular") for doc_id in range(100, 400)],
    *EDGE_CASE_ROWS,
]


def reference_exact_dedup():
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in ENTRIES:
        ids_by_text[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).digest()


@pytest.mark.parametrize("hash_bytes", [16, 0], ids=["full_hash", "all_hashes_collide"])
def test_groups_documents_by_byte_identical_normalized_text(spark, hash_bytes):
    result_df = find_exact_duplicates(documents(spark, ENTRIES), hash_bytes)
    assert collect_sorted_rows(result_df.drop("key")) == sort_rows(
        reference_exact_dedup()
    )


def test_keeps_one_unchanged_row_per_duplicate_group(spark, without_broadcasts):
    docs = documents(spark, ENTRIES)
    deduplicated_rows = collect_sorted_rows(drop_exact_duplicates(docs))
    assert set(deduplicated_rows) <= set(collect_sorted_rows(docs))
    assert [row[:1] for row in deduplicated_rows] == sort_rows(
        row[:1] for row in reference_exact_dedup() if row[3]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
