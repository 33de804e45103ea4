"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input tables. Its result is
written as Parquet and read back as the next stage's `docs`, so an executor failure reruns at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from candlewake.llm.cotraining import drop_low_quality
from candlewake.llm.exact_copies import drop_exact_duplicates
from candlewake.llm.mixing import round_robin_weights, apply_mix, plan_mix
from candlewake.llm.near_copies import drop_near_duplicates
from candlewake.llm.queries import SOURCE_WEIGHTS, packing_layout, read_table
from candlewake.session import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that the co-trained quality classifier accepts.

    Each row is scored independently, with nulls treated as empty. If there are no labels, all rows are kept.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id (nulls last).

    Null and empty texts are treated as equal.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest id (nulls last).

    Texts with no words, including null texts, form a single cluster.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by source weight into shuffled shards.

    Each row appears up to three times, untruncated and with its original id. A null source is treated as
    a separate source, and a null text has zero words.
    """
    return apply_mix(docs, plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS))).select(
        "document.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of every chunk of every row, including repeated rows, in 2,048-token sequences.

    Only texts longer than a sequence are split. A null or empty text becomes a single end token.
    """
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table.

    Every stage except the last preserves its input columns, including extra ones, and leaves their values
    unchanged. Nulls, long texts, ties and duplicate rows are handled as documented by each operator, and an
    empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        previous_scratch = scratch
        scratch = Scratch(spark)
        docs = scratch.table(stage(spark, docs, sf_dir))
        previous_scratch.free()
    return docs
