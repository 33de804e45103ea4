import re
from collections import Counter

import pytest

from candlewake.llm.quality_rules import evaluate_quality
from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, prose, split_words

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def ids(spark, doc_ids):
    return create_df(spark, "doc_id long", [(doc_id,) for doc_id in doc_ids])


def reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference(spark, without_broadcasts):
    fifteen_words = prose(1, 15)
    eight_words = prose(2, 8)
    rows = [
        (1, f"{fifteen_words} {prose(3, 70)} {fifteen_words}"),
        (2, f"{fifteen_words} {prose(3, 69)} {fifteen_words}"),
        (3, "a " * 9),
        (4, "a " * 8),
        (5, "x#\n\n \nx#\nx# \n\n \n<b>|x#\nx#"),
        *[(doc_id, eight_words) for doc_id in range(10, 20)],
        *EDGE_CASE_ROWS,
    ]
    quality_df = evaluate_quality(
        documents(spark, rows), ids(spark, [1, 1, None, 9007])
    )
    expected = [reference_metrics(doc_id, text) for doc_id, text, *_ in rows]
    assert [row[-2:] for row in expected[:2]] == [(30, False), (30, True)]
    assert collect_sorted_rows(quality_df, *METRIC_COLUMNS) == sort_rows(expected)


def test_text_unlike_trusted_documents_is_rejected_at_any_length(spark):
    clean_rows = [(doc_id, prose(doc_id, 30 + doc_id)) for doc_id in range(300)]
    # Synthetic, deliberately corrupted texts.
    junk_rows = [
        (1000 + n_words, prose(n_words, n_words).replace(" ", " | "))
        for n_words in range(20, 620, 30)
    ]
    docs = documents(spark, clean_rows + junk_rows)
    assert collect_sorted_rows(
        evaluate_quality(docs, ids(spark, range(0, 300, 2))).where("NOT kept"),
        "doc_id",
        "base_failed",
    ) == [(doc_id, False) for doc_id, _ in junk_rows]
    assert collect_sorted_rows(
        evaluate_quality(docs, ids(spark, [])).select("log_ratio", "kept").distinct()
    ) == [(0.0, True)]


CLEAN_DOCS = [(doc_id, prose(doc_id, 150)) for doc_id in range(300)]
# Synthetic, deliberately corrupted texts.
NOISY_DOCS = [
    (1000 + i, prose(1000 + i, 150).replace(" ", " | ", 25)) for i in range(20)
]
JUNK = prose(2000, 150).replace(" ", " # ")


def classify_documents(spark, extra_rows, extra_trusted_ids=()):
    quality_df = evaluate_quality(
        documents(spark, CLEAN_DOCS + NOISY_DOCS + extra_rows),
        ids(spark, [*range(0, 300, 2), *extra_trusted_ids]),
    )
    return collect_sorted_rows(quality_df, "doc_id", "kept", "log_ratio")


@pytest.mark.parametrize(
    ("text", "kept"), [(JUNK, False), (prose(2000, 300), True)], ids=["junk", "clean"]
)
def test_results_are_unchanged_when_a_third_of_rows_are_exact_duplicates(
    spark, text, kept
):
    duplicates = [(2000 + i % 80, text.replace(" ", "  ", i % 40)) for i in range(160)]
    baseline = classify_documents(spark, duplicates[:1])
    with_duplicates = classify_documents(spark, duplicates)
    assert [row[1] for row in with_duplicates] == [True] * 300 + [False] * 20 + [
        kept
    ] * 160
    assert with_duplicates[:321] == baseline


def test_threshold_rises_when_a_third_of_rows_are_near_duplicates(spark):
    results = classify_documents(spark, [(2000 + i, f"{JUNK} {i}") for i in range(160)])
    assert [doc_id for doc_id, kept, _ in results if kept] == [*range(300)]


def test_text_counts_as_trusted_once_if_any_duplicate_is_trusted(spark):
    duplicates = [(2000 + i, CLEAN_DOCS[1][1]) for i in range(160)]
    assert classify_documents(spark, duplicates, range(2050, 2100))[
        :320
    ] == classify_documents(spark, [], [1])


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, []), ids(spark, [1])).isEmpty()
