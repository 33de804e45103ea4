"""Queries that run each operator on a directory of tables, all with the signature `(spark, data_dir)`.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic) and
`pages` (page_id, url, html). Large outputs are replaced with digests, so runs are cheap to compare.
"""

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from candlewake.llm.cotraining import classify_quality
from candlewake.llm.exact_copies import find_exact_duplicates
from candlewake.llm.main_text import extract_main_text
from candlewake.llm.mixing import round_robin_weights, plan_mix
from candlewake.llm.near_copies import find_near_duplicates
from candlewake.llm.packing import pack
from candlewake.llm.quality_rules import evaluate_quality
from candlewake.llm.repeated_lines import drop_repeated_lines
from candlewake.llm.secret_ledger import BASE_RULES, FORMAT_RULES, SecretLedger
from candlewake.llm.tokens import tokenize
from candlewake.llm.toxicity import score_toxicity, train_toxicity
from candlewake.session import create_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and flags, using documents labelled as good as the trusted set."""
    trusted_df = read_table(spark, data_dir, "labels").where(col("quality") == 1)
    return evaluate_quality(read_table(spark, data_dir, "documents"), trusted_df)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack `docs`, replacing token ids with a checksum. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    pieces = tokenize(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in three or more documents. Return each document's line counts and cleaned-text digest."""
    cleaned_df = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and combined probabilities of good quality, and whether it is kept."""
    return classify_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop("key")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan with a new ledger and return each document's secret spans, plus counts and a digest for the base rules.

    Base rule spans cover the whole match, so the span of an assignment starts at its keyword.
    """
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    scanned_df = SecretLedger(spark, create_scratch_dir(spark, "ledger"), rules).scan(
        read_table(spark, data_dir, "documents")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word usage in a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), round_robin_weights(SOURCE_WEIGHTS)
    ).usage()


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the ids are held out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    scored_df = score_toxicity(docs, train_toxicity(docs, labels.where(~is_held_out)))
    prediction = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    groups_df = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles_df.withColumn("n_chars", length("text").cast("long"))


QUERIES = (
    html_extraction,
    quality_rules,
    quality_classifier,
    toxicity,
    secret_scan,
    exact_dedup,
    near_dedup,
    line_dedup,
    source_mixing,
    sequence_packing,
)
