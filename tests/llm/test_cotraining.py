import pytest

from candlewake.llm.cotraining import (
    CoTrainingConfig,
    classify_quality,
    cotrain,
    extract_features,
    drop_low_quality,
)
from candlewake.session import materialize
from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, prose

# Synthetic test data. Every fourth text is deliberately corrupted.
ENTRIES = [
    (n, prose(n, 60 + n % 50) if n % 4 else prose(n, 80).upper().replace(" ", "!! "))
    for n in range(400)
]


def make_labels(spark, rows):
    return create_df(spark, "doc_id long, quality int", rows)


def seed_labels(spark):
    invalid_labels = [(None, 0), (50, None), (51, 0), (51, 1), (53, 7), (-5, 1)]
    return make_labels(
        spark, [(n, int(n % 4 > 0)) for n in [*range(40), 0, 1]] + invalid_labels
    )


def test_classifies_unlabelled_documents_from_few_seed_labels(
    spark, without_broadcasts
):
    docs = documents(spark, ENTRIES + EDGE_CASE_ROWS)
    scored_df = materialize(classify_quality(docs, seed_labels(spark)))
    assert collect_sorted_rows(scored_df, "doc_id") == collect_sorted_rows(
        docs, "doc_id"
    )
    assert all(
        0 <= score <= 1
        for row in collect_sorted_rows(
            scored_df, "content_score", "metadata_score", "score"
        )
        for score in row
    )
    assert collect_sorted_rows(
        scored_df.where("doc_id BETWEEN 0 AND 399"), "doc_id", "kept"
    ) == [(n, n % 4 > 0) for n in range(400)]

    filtered_df = drop_low_quality(docs, seed_labels(spark))
    assert filtered_df.columns == docs.columns
    assert set(rows := collect_sorted_rows(filtered_df)) <= set(
        collect_sorted_rows(docs)
    )
    assert sort_rows(row[:1] for row in rows) == collect_sorted_rows(
        scored_df.where("kept"), "doc_id"
    )


def test_each_round_exchanges_new_pseudo_labels_of_both_classes(spark):
    features = materialize(extract_features(documents(spark, ENTRIES)))
    model = cotrain(
        features, seed_labels(spark), CoTrainingConfig(rounds=2, exchanged=5)
    )
    assert model.pseudo_labels == {"content": 20, "metadata": 20}


@pytest.mark.parametrize(
    "known", [[], [(1, 1), (2, 1)]], ids=["no_labels", "only_good_ones"]
)
def test_keeps_all_documents_without_negative_labels(spark, known):
    docs = documents(spark, ENTRIES[:20] + EDGE_CASE_ROWS[:4])
    assert classify_quality(docs, make_labels(spark, known)).where("NOT kept").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert classify_quality(documents(spark, []), seed_labels(spark)).isEmpty()
