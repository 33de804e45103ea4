"""Exact deduplication: group by a 128-bit hash of the content, then compare the bytes within each group.

The first pass shuffles hashes only. The second rereads just the texts that share a hash. These are
aggregated map-side before the shuffle, so a text with any number of duplicates costs one row per task,
and Spark can split skewed partitions in the join that marks the duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    regexp_replace,
    sha2,
    substring,
    unhex,
)

from candlewake.llm.documents import (
    WHITE_SPACE,
    filter_kept_rows,
    row_key,
    dedup_priority,
    text_or_empty,
)
from candlewake.operators.joins import skew_join
from candlewake.session import Scratch, materialize


def find_exact_duplicates(docs: DataFrame, hash_bytes: int = 16) -> DataFrame:
    """Map each row of `docs` to the document kept from its group of exact duplicates.

    Texts are equal if they match after collapsing each run of whitespace to one space. Returns `doc_id`,
    `keep_id` (the smallest id with an equal text), `group_size`, `kept`, `digest` (the SHA-256 of the
    normalized text, whose first `hash_bytes` bytes are the grouping key) and `key` (see `documents.row_key`).

    Null text is treated as empty, and texts are compared in full. Exactly one row per group is kept, even
    if that row is duplicated; all duplicates count toward `group_size`. A row with a null id is kept only
    if no row in its group has an id. Other columns are ignored, and empty input returns no rows.
    """
    digest = unhex(sha2(_normalize_whitespace(text_or_empty()), 256)).alias("digest")
    content_hash = substring("digest", 1, hash_bytes)
    with Scratch(docs.sparkSession) as scratch:
        hashed = scratch.table(docs.select(row_key().alias("key"), digest)).withColumn(
            "hash", content_hash
        )
        shared_hashes = (
            hashed.groupBy("hash").count().where(col("count") > 1).select("hash")
        )
        candidate_keys = scratch.join_side(
            skew_join(hashed, shared_hashes, ["hash"], "left_semi")
            .select("key")
            .distinct()
        )

        unique_rows = skew_join(hashed, candidate_keys, ["key"], "left_anti")
        texts = skew_join(
            docs.select("doc_id", "text", row_key().alias("key")),
            candidate_keys,
            ["key"],
            "left_semi",
        )
        candidates = texts.select(
            dedup_priority().alias("rank"),
            _normalize_whitespace(text_or_empty()).alias("content"),
            digest,
        )
        candidates = scratch.table(candidates).withColumn("hash", content_hash)
        groups = candidates.groupBy("hash", "content").agg(
            F.min("rank").alias("first"), count("*").alias("size")
        )
        matched = skew_join(candidates, groups, ["hash", "content"]).withColumn(
            "key", col("rank.key")
        )

        unique_results = _select_dedup_results(
            unique_rows, col("key.doc_id"), lit(1), lit(True)
        )
        candidate_results = _select_dedup_results(
            matched,
            col("first.key.doc_id"),
            col("size"),
            col("rank.row") == col("first.row"),
        )
        return materialize(unique_results.unionByName(candidate_results))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns unchanged."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))


def _normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to one space. The pattern skips single spaces, the most common case."""
    return regexp_replace(text, f"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<! ))", " ")


def _select_dedup_results(
    df: DataFrame, keep_id: Column, group_size: Column, is_kept: Column
) -> DataFrame:
    group_size = group_size.cast("long").alias("group_size")
    return df.select(
        "key.doc_id",
        keep_id.alias("keep_id"),
        group_size,
        is_kept.alias("kept"),
        "digest",
        "key",
    )
