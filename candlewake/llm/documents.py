"""Shared conventions and helpers for document tables.

Null text is treated as empty. `doc_id` may be null or duplicated: every row is a document, and null ids
sort last. Operators read only the columns they name, so extra columns cannot cause name collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

from candlewake.operators.joins import skew_join
from candlewake.session import Scratch

WHITE_SPACE = " \t\n\v\f\r"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(f"[^{WHITE_SPACE}]+")).cast("long")


def row_key(*extra_columns: str) -> Column:
    """Build a compact join key from the document id and a hash that distinguishes rows with the same id."""
    return struct("doc_id", xxhash64(text_or_empty(), *extra_columns).alias("content"))


def dedup_priority() -> Column:
    """Build the sort key for choosing which duplicate to keep: by id, nulls last. It is unique once materialized."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        row_key().alias("key"),
        monotonically_increasing_id().alias("row"),
    )


def get_valid_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return `doc_id, label` for each id whose 0/1 labels in `column` agree. Other label values are ignored."""
    parsed = labels.where(col("doc_id").isNotNull()).select(
        "doc_id", col(column).try_cast("double").alias("label")
    )
    means = (
        parsed.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("share"))
    )
    return means.where(col("share").isin(0, 1)).select(
        "doc_id", col("share").cast("int").alias("label")
    )


def fetch_rows(docs: DataFrame, key: Column, lookup_keys: DataFrame) -> DataFrame:
    """Join `lookup_keys` to `docs` on `key`, adding the matching row as a `document` struct.

    `lookup_keys` has one row per key, and its `repeated` column flags keys that may match multiple documents.
    Only those are deduplicated, so all other texts are shuffled at most once.
    """
    lookup = Scratch(docs.sparkSession).join_side(lookup_keys)
    keyed = docs.select(key.alias("key"), struct("*").alias("document"))
    unique_matches = skew_join(keyed, lookup.where(~col("repeated")), ["key"])
    if lookup.where("repeated").isEmpty():
        return unique_matches
    duplicate_matches = skew_join(keyed, lookup.where("repeated"), ["key"])
    deduplicated = duplicate_matches.groupBy("key").agg(
        min_by(struct("*"), to_json("document")).alias("chosen")
    )
    return unique_matches.unionByName(deduplicated.select("chosen.*"))


def filter_kept_rows(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked as kept in `results` (`key, kept` per input row), with all columns."""
    by_key = results.groupBy("key").agg(
        F.max("kept").alias("kept"), (count("*") > 1).alias("repeated")
    )
    return fetch_rows(docs, row_key(), by_key.where("kept").drop("kept")).select(
        "document.*"
    )
