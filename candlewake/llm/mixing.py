"""Sample whole documents from weighted sources into shuffled shards.

1. Each source gets a target word count and is sampled in random order for as many epochs as needed.
2. The draws are split into blocks, which gives each source an exact quota of blocks.
3. `splitting_tree` distributes the quotas across the shards as disjoint ranges of slots.
4. A permutation of each source's blocks fills the slots, and every shard shuffles its own documents.

Planning shuffles only sizes and keys; texts are fetched last, by `apply_mix`. No step moves a whole source
into one task. Only the source summary, which has one row per source, is processed in a single partition.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from candlewake.llm.documents import fetch_rows, row_key, text_or_empty, word_count
from candlewake.llm.splitting_tree import split_quotas
from candlewake.operators.joins import skew_join
from candlewake.session import Scratch, materialize

# A prime larger than any block count, so modular multiplication by it permutes the blocks.
_PRIME = 2**61 - 1
# How many documents to look ahead in a source's order when filling the remaining gap to its target.
_MAX_GAP_FILLERS = 64

# Takes one row per `source`, with its `source_size`, and adds a `weight` column.
SourceWeightFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. `documents` has one row per input row: `row, key, size, source_size, target`.

    `draws` has one row for each time a document is sampled: `row, key, size, epoch, shard`, and `order`,
    the random sort key within its shard.
    """

    documents: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id, size, source_size, target` and `taken` (words sampled, including repeats) per input row."""
        sampled_words = self.draws.groupBy("row").agg(F.sum("size").alias("taken"))
        joined = self.documents.join(sampled_words, "row", "left").fillna(0, "taken")
        return joined.select("key.doc_id", "size", "source_size", "target", "taken")


def round_robin_weights(weights: Sequence[float]) -> SourceWeightFn:
    """Return a function that assigns `weights` round-robin to sources sorted by name (code point order, nulls last)."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        return sources.withColumn(
            "weight",
            get(lit([float(weight) for weight in weights]), rank % len(weights)),
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: SourceWeightFn,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_docs: int = 8,
    shard_words: int = 1 << 18,
    seed: int = 0,
) -> MixPlan:
    """Plan how often each document is sampled and which shards it goes to. `docs` also needs a `source`.

    The word budget, `fraction` of all words, is split across sources by weight. Each target is capped at
    `max_epochs` times the source size, and the excess is redistributed by weight. A source's sampled word count is
    within half a document of its target, and its documents' draw counts differ by at most one. The plan is deterministic.

    Null text has no words, and a null source is treated as a separate source. Sources with no words, or with a
    null or non-positive weight, are not sampled. Long texts are never truncated. Duplicate rows and rows with a
    null id are separate documents. Other columns are ignored, and empty input returns an empty mix.
    """
    with Scratch(docs.sparkSession) as scratch:
        size = word_count(text_or_empty()).alias("size")
        row_id = monotonically_increasing_id().alias("row")
        sizes = scratch.table(
            docs.select(row_id, row_key("source").alias("key"), "source", size)
        )
        totals = sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("source_docs")
        )
        source_id = row_number().over(Window.orderBy("source"))
        sources = scratch.table(weight_fn(totals).withColumn("source_id", source_id))
        total_words, max_source_docs = (
            sources.agg(F.sum("source_size"), F.max("source_docs")).fillna(0).first()
        )

        targets = scratch.join_side(
            _with_targets(sources, fraction * total_words, max_epochs)
        )
        ranked = _with_random_rank(
            skew_join(sizes, targets, ["source"]),
            math.isqrt(max_source_docs) + 1,
            seed,
            scratch,
        )
        documents = materialize(ranked)
        draws = scratch.table(_build_draws(documents, block_docs, scratch))

        quotas = scratch.join_side(
            draws.groupBy("source_id").agg((F.max("block") + 1).alias("blocks"))
        )
        shard_quotas = scratch.table(
            split_quotas(
                quotas, max(1, math.ceil(fraction * total_words / shard_words)), seed
            )
        )
        slot = explode(sequence("first", col("first") + col("blocks") - 1)).alias(
            "slot"
        )
        slotted = skew_join(draws, quotas, ["source_id"]).withColumn(
            "slot", _permuted_block(seed)
        )
        sharded = slotted.join(
            shard_quotas.select("source_id", "shard", slot), ["source_id", "slot"]
        )
        order = xxhash64(lit(seed), "source_id", "turn").alias("order")
        return MixPlan(
            documents,
            materialize(sharded.select("row", "key", "size", "epoch", "shard", order)),
        )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return `shard, order, document` for each draw in a plan built from `docs`.

    `document` is a struct of all columns. Each shard is in a single partition, in its shuffled order.
    """
    key_flags = plan.documents.groupBy("key").agg((count("*") > 1).alias("repeated"))
    draws = materialize(
        skew_join(plan.draws.select("key", "shard", "order"), key_flags, ["key"])
    )
    scratch = Scratch(docs.sparkSession)
    keyed = docs.select(row_key("source").alias("key"), struct("*").alias("document"))
    matched = skew_join(keyed, scratch.join_side(draws.where("NOT repeated")), ["key"])
    if not (duplicate_key_draws := draws.where("repeated")).isEmpty():
        deduplicated = fetch_rows(
            docs,
            row_key("source"),
            duplicate_key_draws.select("key", "repeated").distinct(),
        )
        matched = matched.unionByName(
            skew_join(duplicate_key_draws, deduplicated.drop("repeated"), ["key"])
        )
    return (
        matched.select("shard", "order", "document")
        .repartition("shard")
        .sortWithinPartitions("shard", "order")
    )


def _with_targets(sources: DataFrame, word_budget: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        aggs = F.sum(when(is_capped, cap)).alias("capped"), F.sum(
            when(~is_capped, weight)
        ).alias("free")
        capped_words, uncapped_weight = sources.agg(*aggs).fillna(0).first()
        if (
            not uncapped_weight
            or (word_budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = (word_budget - capped_words) / uncapped_weight


def _with_random_rank(
    sizes: DataFrame, num_buckets: int, seed: int, scratch: Scratch
) -> DataFrame:
    """Add each document's random `rank` within its source and the inclusive cumulative word count (`reached`).

    Sources are hashed into `num_buckets` buckets (about the square root of the document count), each ranked separately.
    """
    row_hash = xxhash64(lit(seed), "key")
    bucketed = sizes.withColumns(
        {"lot": row_hash, "range": pmod(row_hash, lit(num_buckets))}
    )
    source_window = Window.partitionBy("source_id").orderBy("range")
    bucket_totals = bucketed.groupBy("source_id", "range").agg(
        count("*").alias("docs"), F.sum("size").alias("words")
    )
    prefix_sums = [
        (F.sum(name).over(source_window) - col(name)).alias(f"{name}_before")
        for name in ("docs", "words")
    ]
    offsets = scratch.join_side(
        bucket_totals.select("source_id", "range", *prefix_sums)
    )

    bucket_window = Window.partitionBy("source_id", "range").orderBy(
        "lot", "key", "row"
    )
    rank = (col("docs_before") + row_number().over(bucket_window) - 1).alias("rank")
    cumulative_words = (col("words_before") + F.sum("size").over(bucket_window)).alias(
        "reached"
    )
    columns = [
        "row",
        "key",
        "size",
        "source_id",
        "source_size",
        "source_docs",
        "target",
    ]
    return bucketed.join(offsets, ["source_id", "range"]).select(
        *columns, rank, cumulative_words
    )


def _build_draws(documents: DataFrame, block_docs: int, scratch: Scratch) -> DataFrame:
    """Return one row for each time a document is sampled. `turn` numbers a source's draws consecutively.

    After a source's full epochs, documents are sampled in rank order while they fit within its target, followed
    by a few that fill the remaining gap.
    """
    full_epochs = floor(col("target") / greatest("source_size", lit(1)))
    remainder = col("target") - full_epochs * col("source_size")
    fits = (col("reached") <= remainder) & (remainder > 0)
    annotated = documents.withColumns(
        {"epochs": full_epochs, "rest": remainder, "fits": fits}
    )
    annotated = annotated.join(
        scratch.join_side(_select_gap_fillers(annotated, scratch)), "row", "left"
    )

    num_draws = col("epochs") + (col("fits") | isnotnull("last_rank")).cast("long")
    exploded = annotated.where(num_draws > 0).withColumn(
        "epoch", explode(sequence(lit(0), num_draws - 1))
    )
    rank = coalesce(when(col("epoch") == col("epochs"), col("last_rank")), "rank")
    draws = exploded.withColumn("turn", col("epoch") * col("source_docs") + rank)
    return draws.select(
        "row",
        "key",
        "size",
        "source_id",
        "epoch",
        "turn",
        expr(f"turn div {block_docs:d} AS block"),
    )


def _select_gap_fillers(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """Return `row` and `last_rank` (rank in the last epoch) for documents that fill the gap to a source's target.

    Candidates that fit are added greedily, largest first. The smallest skipped one is added too if it reduces the error.
    """
    gap = (F.max("rest") - F.sum(when(col("fits"), col("size")).otherwise(0))).alias(
        "gap"
    )
    gaps = scratch.join_side(
        documents.groupBy("source_id")
        .agg(gap, count_if("fits").alias("next"))
        .where("gap > 0")
    )
    is_candidate = col("rank").between(col("next"), col("next") + _MAX_GAP_FILLERS)
    largest_first = sort_array(
        collect_list(struct("size", "rank", "row")), asc=False
    ).alias("pool")
    candidates = (
        skew_join(documents, gaps, ["source_id"])
        .where(is_candidate)
        .groupBy(*gaps.columns)
        .agg(largest_first)
    )

    def add_if_fits(acc: Column, document: Column) -> Column:
        updated = acc.withField("gap", acc["gap"] - document["size"])
        updated = updated.withField("rows", array_append(acc["rows"], document["row"]))
        return when(document["size"] <= acc["gap"], updated).otherwise(
            acc.withField("spare", document)
        )

    def finish(acc: Column) -> Column:
        with_spare = array_append(acc["rows"], acc["spare"]["row"])
        return when(acc["spare"]["size"] < 2 * acc["gap"], with_spare).otherwise(
            acc["rows"]
        )

    initial = struct(
        "gap",
        array().cast("array<bigint>").alias("rows"),
        get("pool", 0).alias("spare"),
    )
    fillers = candidates.select(
        "next",
        posexplode(aggregate("pool", initial, add_if_fits, finish)).alias(
            "place", "row"
        ),
    )
    return fillers.select("row", (col("next") + col("place")).alias("last_rank"))


def _permuted_block(seed: int) -> Column:
    """Return the slot of `block` under an affine permutation of the source's `blocks`."""
    affine_index = col("block").cast("decimal(18, 0)") * _PRIME + xxhash64(
        lit(seed), "source_id"
    )
    return pmod(affine_index, col("blocks")).cast("long")
