import math

from pyspark.sql.functions import col

from candlewake.llm.cotraining import CoTrainingConfig, classify_quality
from candlewake.llm.documents import get_valid_labels
from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpora import documents, prose


def test_only_binary_labels_are_valid(spark):
    rows = [
        (1, 1.0),
        (2, 0.0),
        (3, 0.5),
        (4, 1.5),
        (5, math.nan),
        (6, None),
        (7, 0.0),
        (7, 1.0),
        (None, 1.0),
    ]
    labels = create_df(spark, "doc_id long, quality double", rows)
    assert collect_sorted_rows(get_valid_labels(labels, "quality")) == [(1, 1), (2, 0)]


def test_labels_join_to_documents_with_32_bit_ids(spark):
    # Synthetic test data. Texts with odd ids are deliberately corrupted.
    entries = [
        (n, prose(n, 100).replace(" ", "### " if n % 2 else " ")) for n in range(40)
    ]
    docs = documents(spark, entries).withColumn("doc_id", col("doc_id").cast("int"))
    labels = create_df(
        spark, "doc_id int, quality int", [(n, 1 - n % 2) for n in range(30)]
    )
    predictions = classify_quality(docs, labels, CoTrainingConfig(rounds=1))
    assert collect_sorted_rows(predictions, "doc_id", "kept") == [
        (n, n % 2 == 0) for n in range(40)
    ]
