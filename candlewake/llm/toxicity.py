"""Train a recurrent network on a bounded sample of labeled texts and use it to score toxicity.

Scoring is a single pass with no shuffle: the model is broadcast, and each task processes every window of the
texts in its partition. See `window_network` for the model architecture.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from candlewake.llm.bag_minhash import Bags, compute_signatures
from candlewake.llm.documents import get_valid_labels, text_or_empty
from candlewake.llm.window_network import Architecture, WindowNetwork, train
from candlewake.llm.words import iter_chunks, mix64


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on training rows and text bytes. Texts are sampled by hash and never truncated."""

    rows: int = 2_000
    text_bytes: int = 6_000_000


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    arch: Architecture = Architecture(),
) -> WindowNetwork | None:
    """Train on `labels` (`doc_id` and a 0/1 `toxic` column), or return None if either class has no examples.

    Null labels, conflicting labels and labels with no matching document are ignored.
    """
    examples = _deduplicate_by_minhash(_sample_examples(docs, labels, limits))
    if len(examples["label"].unique()) < 2:
        return None
    return train(examples["text"].combine_chunks(), examples["label"].to_numpy(), arch)


def score_toxicity(docs: DataFrame, network: WindowNetwork | None) -> DataFrame:
    """Return `doc_id` and a `score` between 0 and 1 for every row of `docs`. The score depends only on the text.

    A null text is scored as empty, and every window of a long text is processed. Duplicate rows and rows
    with a null id are each scored. If `network` is None, all scores are 0. Other columns are ignored, and
    empty input produces no rows.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    if network is None:
        return texts.select("doc_id", lit(0.0).alias("score"))
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        vars(network) | {"shape": vars(network.shape)}
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only plain data is broadcast, because executors may not have this package's classes.
        model = WindowNetwork(
            **model_broadcast.value
            | {"shape": Architecture(**model_broadcast.value["shape"])}
        )
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "score": model.probabilities(chunk["text"])}
            )

    return texts.mapInArrow(score_partition, "doc_id long, score double")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> pa.Table:
    valid_labels = get_valid_labels(labels, "toxic").withColumn(
        "lot", xxhash64("doc_id")
    )
    clean, toxic = (
        valid_labels.where(col("label") == label).orderBy("lot").limit(limits.rows)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    num_bytes = octet_length("text")
    texts = (
        texts.where(num_bytes <= limits.text_bytes)
        .groupBy("label", "lot")
        .agg(F.min("text").alias("text"))
    )
    with_running_total = texts.withColumn(
        "so_far", F.sum(num_bytes).over(Window.partitionBy("label").orderBy("lot"))
    )
    return (
        with_running_total.where(col("so_far") <= limits.text_bytes)
        .toArrow()
        .sort_by("lot")
    )


def _deduplicate_by_minhash(examples: pa.Table) -> pa.Table:
    """Keep one example per label and MinHash value, ordered by hash.

    Otherwise, rare words in a heavily duplicated text would appear representative of its class.
    """
    hashes = [
        compute_signatures(Bags.of(chunk["text"], 3), 1)[:, 0]
        for chunk in iter_chunks(examples.to_batches())
    ]
    keys = mix64(np.concatenate([np.empty(0, np.uint64), *hashes])) + examples[
        "label"
    ].to_numpy().astype(np.uint64)
    return examples.take(np.unique(keys, return_index=True)[1])
