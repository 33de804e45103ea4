import math
import random
from collections import defaultdict

from candlewake.llm.repeated_lines import (
    LineIndex,
    drop_repeated_lines,
    extract_line_occurrences,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, prose

NOTICE = "All rights reserved."


def reference_line_dedup(rows):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    def sort_key(doc_id):
        return -math.inf if doc_id is None else doc_id

    doc_ids_by_line = defaultdict(set)
    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text, *_ in rows]
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalize_line(line)].add(sort_key(doc_id))
    keep_id_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    for doc_id, lines in doc_lines:
        retained_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize_line(line), sort_key(doc_id))
            == sort_key(doc_id)
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_line_in_three_or_more_documents_is_kept_only_in_highest_doc_id(spark):
    rows = [
        (1, f"{NOTICE}\nfirst\n{NOTICE}\n"),
        (2, f"\t{NOTICE.upper()} \r"),
        (3, f"{NOTICE}\n{NOTICE}"),
        *[(doc_id, "nineteen characters") for doc_id in (4, 5, 6)],
        *[
            (doc_id, f"{letter}cole primaire du village")
            for doc_id, letter in ((7, "é"), (8, "é"), (9, "É"))
        ],
    ]
    cleaned_rows = collect_sorted_rows(drop_repeated_lines(documents(spark, rows)))
    assert cleaned_rows[:2] == [(1, "first\n", 4, 2), (2, "", 1, 1)]
    assert [row[:2] for row in cleaned_rows[2:]] == rows[2:]


def test_batched_dedup_matches_reference(spark, without_broadcasts):
    rng = random.Random(1)
    lines = [prose(seed, 6) for seed in range(300)] + [
        prose(9007, 40),
        prose(1000, 100),
        NOTICE,
    ] * 20
    rows = [
        (doc_id << 55, "\n".join(rng.choices(lines, k=6))) for doc_id in range(-50, 100)
    ] + EDGE_CASE_ROWS
    assert collect_sorted_rows(
        drop_repeated_lines(documents(spark, rows), batches=5)
    ) == sort_rows(reference_line_dedup(rows))


def test_index_handles_out_of_order_and_replayed_batches_and_stays_compact(
    spark, tmp_path
):
    index_path = tmp_path / "it's an index"

    def add_batch(*doc_ids):
        index = LineIndex(spark, str(index_path), runs_per_level=2, buckets=2)
        index.add(
            extract_line_occurrences(
                documents(spark, [(doc_id, NOTICE) for doc_id in doc_ids])
            )
        )
        return [run.level for run in index.runs()], collect_sorted_rows(
            index.shared_lines(), "keeper"
        )

    assert add_batch(50, 60) == ([0], [])
    # Simulate partial output from a failed write.
    (index_path / "level-0-batches-1-1-buckets-2").mkdir()
    (index_path / "level-0-batches-1-1-buckets-2/part-0.parquet").write_text("cut off")
    assert add_batch(50, 60) == ([1], [])
    assert add_batch(*range(40)) == ([1, 0], [(60,)])
    assert add_batch(70, 1) == ([2], [(70,)])
    assert collect_sorted_rows(
        spark.read.parquet(str(index_path / "level-2-batches-0-3-buckets-2")), "holder"
    ) == [(50,), (60,), (70,)]
    assert add_batch(2, 3, 70) == ([2, 0], [(70,)])
    assert (
        spark.read.schema("holder long")
        .parquet(str(index_path / "level-0-batches-4-4-buckets-2"))
        .isEmpty()
    )


def test_index_preserves_other_files_and_lists_obsolete_folders(spark, tmp_path):
    # Simulate partial output from a failed write and a table owned by another job.
    partial_file = tmp_path / "level-0-batches-0-0-buckets-2/part-0.parquet"
    unrelated_file = tmp_path / "report-2025/_SUCCESS"
    for file in (partial_file, unrelated_file):
        file.parent.mkdir()
        file.write_text("untouched")

    index = LineIndex(spark, str(tmp_path), runs_per_level=2, buckets=2)
    for doc_ids in ((1, 2), (3,)):
        index.add(
            extract_line_occurrences(
                documents(spark, [(doc_id, NOTICE) for doc_id in doc_ids])
            )
        )

    assert collect_sorted_rows(index.shared_lines(), "keeper") == [(3,)]
    assert partial_file.read_text() == unrelated_file.read_text() == "untouched"
    assert [folder.rpartition("/")[2] for folder in index.obsolete_folders()] == [
        "level-0-batches-0-0-buckets-2",
        "level-0-batches-0-0-buckets-2-retry-1",
        "level-0-batches-1-1-buckets-2",
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()
