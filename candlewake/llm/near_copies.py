"""Near-duplicate detection: connected components of documents with high weighted Jaccard similarity.

1. Each distinct text gets a BagMinHash signature, and LSH banding buckets it with its likely matches.
2. Texts in shared buckets are grouped by anchor, the most central text in their buckets. Groups are split into
   blocks of bounded size, each with a copy of the anchor, and a task verifies one block by exact multiset overlap.
   This takes linear work and resolves a cluster of near duplicates of any size.
3. A bucket is unresolved if it spans multiple blocks and multiple components. Texts with too many exclusive
   shingles to match any other are pruned, which empties the buckets caused by shared boilerplate.
4. In the remaining buckets, blocks of texts outside the largest component are compared with all other blocks
   of that bucket. Only this step can be superlinear.

No bucket is capped and no candidate is skipped. Tasks emit a spanning forest, never all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from candlewake.llm.bag_minhash import Bags, compute_signatures
from candlewake.llm.documents import (
    filter_kept_rows,
    row_key,
    dedup_priority,
    text_or_empty,
)
from candlewake.llm.words import (
    lengths_to_offsets,
    hash_to_bucket,
    iter_chunks,
    mix64,
    segment_ids,
)
from candlewake.operators.components import connect
from candlewake.operators.joins import skew_join
from candlewake.session import Scratch, materialize

_SHINGLES_PER_PRODUCT = 4096
# Sentinel owner for a shingle that appears in multiple bags.
_MULTIPLE_OWNERS = 0


@dataclass(frozen=True)
class NearDuplicateConfig:
    """LSH and blocking settings. The default bands miss a pair right at the threshold with probability 1 in 300,000.

    A block holds about `block_texts` texts or `block_shingles` shingles, whichever limit is reached first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    block_texts: int = 768
    block_shingles: int = 750_000


def find_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Assign each row of `docs` to its connected component of near duplicates.

    Returns `doc_id`, `class_id` (the smallest id in the component), `class_size`, `kept` (true for exactly one
    row per component, which has that id) and `key` (see `documents.row_key`).

    Null text is treated as empty. Texts too short for a shingle match only texts with the same words. Long
    texts are compared in full, and the similarity threshold is inclusive. Duplicate rows all count, and a row
    with a null id is kept only if no row in its component has an id. Other columns are ignored, and empty
    input returns no rows.
    """
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.table(_compute_sketches(docs, config))
        representative = F.min(struct("rank.key", "weight", "buckets")).alias("first")
        texts = scratch.table(
            sketches.groupBy("node").agg(representative).select("node", "first.*")
        )
        members = scratch.table(
            _filter_shared_buckets(
                texts.select("node", explode_outer("buckets").alias("bucket")), scratch
            )
        )

        anchored = scratch.table(
            texts.drop("buckets").join(_assign_anchors(members, scratch), "node")
        )
        node_blocks = scratch.table(_assign_blocks(anchored, config, scratch))
        bags = scratch.table(
            _with_shingle_bags(docs, scratch.join_side(node_blocks), config)
        )
        edges = connect(_verify_candidates(_replicate_anchors(bags), config))

        node_components = _with_component(
            node_blocks.select("node", "weight", "anchor", "block"), edges
        )
        unresolved = scratch.table(
            _filter_unresolved_buckets(
                skew_join(members, scratch.join_side(node_components), ["node"]),
                scratch,
            )
        )
        if not unresolved.isEmpty():
            edges = connect(
                edges.unionByName(
                    _verify_candidates(
                        _build_remaining_tiles(unresolved, bags, config, scratch),
                        config,
                    )
                )
            )

        rows = _with_component(sketches.select("rank", "node"), edges)
        components = rows.groupBy("class").agg(
            F.min("rank").alias("first"), count("*").alias("class_size")
        )
        is_kept = (col("rank.row") == col("first.row")).alias("kept")
        columns = [
            "rank.key.doc_id",
            col("first.key.doc_id").alias("class_id"),
            "class_size",
            is_kept,
            "rank.key",
        ]
        return materialize(skew_join(rows, components, ["class"]).select(*columns))


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all columns unchanged."""
    return filter_kept_rows(docs, find_near_duplicates(docs, config))


def _compute_sketches(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Compute each row's dedup priority (`rank`), text hash (`node`), shingle count (`weight`) and LSH `buckets`."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            bags = Bags.of(chunk["text"], config.shingle_words)
            bands = compute_signatures(bags, config.bands * config.band_slots).reshape(
                -1, config.band_slots
            )
            offsets = np.arange(len(chunk) + 1, dtype=np.int32) * config.bands
            buckets = pa.ListArray.from_arrays(
                offsets, mix64(bands).sum(axis=1).view(np.int64)
            )
            with_weight = chunk.drop_columns("text").append_column(
                "weight", pa.array(bags.totals)
            )
            yield with_weight.append_column("buckets", buckets)

    node = substring(unhex(sha2(text_or_empty(), 256)), 1, 16).alias("node")
    texts = docs.select(
        dedup_priority().alias("rank"), node, text_or_empty().alias("text")
    )
    output_template = texts.selectExpr(
        "rank",
        "node",
        "CAST(NULL AS long) AS weight",
        "CAST(NULL AS array<long>) AS buckets",
    )
    return texts.mapInArrow(sketch_batches, output_template.schema)


def _filter_shared_buckets(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep the `node, bucket` rows of buckets with multiple nodes, and add the bucket's `size`."""
    sizes = members.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    return skew_join(members, scratch.join_side(sizes), ["bucket"])


def _assign_anchors(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each node an `anchor`: the node in its buckets, itself included, with the largest total bucket size."""
    centrality = scratch.join_side(
        members.groupBy("node").agg(F.sum("size").alias("crowd"))
    )
    most_central = F.max(struct("crowd", "node")).alias("leader")
    bucket_anchors = (
        skew_join(members, centrality, ["node"]).groupBy("bucket").agg(most_central)
    )
    candidates = skew_join(members, scratch.join_side(bucket_anchors), ["bucket"])
    return candidates.groupBy("node").agg(F.max("leader")["node"].alias("anchor"))


def _blocks_needed(config: NearDuplicateConfig, condition: Column) -> Column:
    load = greatest(
        lit(1 / config.block_texts),
        least(col("weight") / config.block_shingles, lit(1.0)),
    )
    return ceil(F.sum(when(condition, load).otherwise(0.0)))


def _assign_blocks(
    anchored: DataFrame, config: NearDuplicateConfig, scratch: Scratch
) -> DataFrame:
    """Add each node's `block` within its anchor group, and the group's number of `blocks`."""
    block_counts = scratch.join_side(
        anchored.groupBy("anchor").agg(
            _blocks_needed(config, lit(True)).alias("blocks")
        )
    )
    return skew_join(anchored, block_counts, ["anchor"]).withColumn(
        "block", pmod(xxhash64("node"), "blocks")
    )


def _with_shingle_bags(
    docs: DataFrame, nodes: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Add each node's shingle `bag` by joining to `docs` on `key`. Nodes are deduplicated only within each task."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for chunk in iter_chunks(batches):
            unseen = {
                node: index
                for index, node in enumerate(chunk["node"].to_pylist())
                if node not in seen
            }
            if unseen:
                seen.update(unseen)
                chunk = chunk.take(list(unseen.values()))
                bags = Bags.of(chunk["text"], config.shingle_words)
                yield chunk.drop_columns("text").append_column("bag", bags.as_sets())

    texts = skew_join(
        docs.select(row_key().alias("key"), text_or_empty().alias("text")),
        nodes,
        ["key"],
    ).drop("key")
    return texts.mapInArrow(
        shingle_batches,
        texts.drop("text").withColumn("bag", lit(None).cast("array<long>")).schema,
    )


def _replicate_anchors(bags: DataFrame) -> DataFrame:
    """Build one `tile` per block, replicating each anchor to all blocks in its group to connect their components."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    blocks = when(col("node") == col("anchor"), all_blocks).otherwise(array("block"))
    replicated = bags.withColumn("block", explode_outer(blocks))
    return replicated.select(xxhash64("anchor", "block").alias("tile"), "node", "bag")


def _with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    joined = skew_join(df, edges.withColumnRenamed("child", "node"), ["node"], "left")
    return joined.withColumn("class", coalesce("parent", "node")).drop("parent")


def _filter_unresolved_buckets(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep the members of buckets that may still contain an undiscovered match."""
    varies = [
        F.min(column) != F.max(column)
        for column in (xxhash64("class"), xxhash64("anchor", "block"))
    ]
    buckets = (
        members.groupBy("bucket")
        .agg((varies[0] & varies[1]).alias("open"))
        .where("open")
    )
    return skew_join(members, scratch.join_side(buckets), ["bucket"], "left_semi")


def _build_remaining_tiles(
    members: DataFrame, bags: DataFrame, config: NearDuplicateConfig, scratch: Scratch
) -> DataFrame:
    """Return `tile, node, bag` rows so that any pair in a bucket that could merge two components shares a tile."""
    nodes = scratch.join_side(members.select("node", "weight").distinct())
    bags = skew_join(bags, nodes, ["node"], "left_semi")
    num_slices = nodes.agg(F.sum("weight")).first()[0] // config.block_shingles + 1
    exclusive_counts = scratch.join_side(_count_exclusive_shingles(bags, num_slices))
    members = scratch.table(
        _filter_unresolved_buckets(
            scratch.table(
                _prune_by_similarity_bound(members, exclusive_counts, config, scratch)
            ),
            scratch,
        )
    )

    component_sizes = members.groupBy("bucket", "class").count()
    largest = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "class")).alias("top")
    )
    members = skew_join(members, scratch.join_side(largest), ["bucket"])
    is_minor = col("class") != col("top.class")
    block_counts = _blocks_needed(config, is_minor).alias(
        "stray_blocks"
    ), _blocks_needed(config, ~is_minor).alias("top_blocks")
    members = skew_join(
        members,
        scratch.join_side(members.groupBy("bucket").agg(*block_counts)),
        ["bucket"],
    )

    # Minor blocks (outside the largest component) are numbered first and pair with every block; the rest pair only with them.
    node_hash = xxhash64("node")
    minor_blocks = col("stray_blocks")
    block = when(is_minor, pmod(node_hash, minor_blocks)).otherwise(
        minor_blocks + pmod(node_hash, "top_blocks")
    )
    paired_blocks = sequence(
        lit(0),
        when(is_minor, minor_blocks + col("top_blocks")).otherwise(minor_blocks) - 1,
    )
    tiles = transform(
        paired_blocks,
        lambda other: xxhash64("bucket", least(block, other), greatest(block, other)),
    )
    node_tiles = scratch.join_side(
        members.select("node", explode_outer(tiles).alias("tile"))
    )
    return skew_join(bags, node_tiles, ["node"]).select("tile", "node", "bag")


def _prune_by_similarity_bound(
    members: DataFrame,
    exclusive_counts: DataFrame,
    config: NearDuplicateConfig,
    scratch: Scratch,
) -> DataFrame:
    """Keep members that would reach the threshold if the bucket's smallest bag had all their non-exclusive shingles."""
    min_weights = scratch.join_side(
        members.groupBy("bucket").agg(F.min("weight").alias("lightest"))
    )
    joined = skew_join(members, min_weights, ["bucket"]).withColumn(
        "holder", xxhash64("node")
    )
    max_overlap = col("weight") - zeroifnull("private")
    upper_bound = max_overlap / (
        col("weight") + greatest("lightest", max_overlap) - max_overlap
    )
    return (
        skew_join(joined, exclusive_counts, ["holder"], "left")
        .where(upper_bound >= config.threshold)
        .select(*members.columns)
    )


def _count_exclusive_shingles(bags: DataFrame, num_slices: int) -> DataFrame:
    """Count the shingles exclusive to each node, returning the node hash (`holder`) and the count (`private`).

    Shingles are merged map-side first, then shuffled as one array per slice of the hash range.
    """

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "bag"):
            owners = np.repeat(chunk["holder"], chunk["bag"].value_lengths())
            shingles, owners = _resolve_shingle_owners(
                chunk["bag"].flatten().to_numpy().view(np.uint64), owners
            )
            slice_ids, starts = np.unique(
                hash_to_bucket(shingles, num_slices), return_index=True
            )
            offsets = np.append(starts, len(shingles)).astype(np.int32)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (shingles.view(np.int64), owners)
            ]
            yield pa.record_batch(
                [slice_ids, *list_arrays], names=["slice", "shingles", "holders"]
            )

    def count_by_owner(slice_table: pa.Table) -> pa.Table:
        _, owners = _resolve_shingle_owners(
            *(
                pc.list_flatten(slice_table[name]).to_numpy()
                for name in ("shingles", "holders")
            )
        )
        return pa.table(
            np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True),
            names=["holder", "private"],
        )

    partitioned = bags.select(xxhash64("node").alias("holder"), "bag")
    partitioned = partitioned.mapInArrow(
        partition_shingles, "slice long, shingles array<long>, holders array<long>"
    )
    counts = partitioned.groupBy("slice").applyInArrow(
        count_by_owner, "holder long, private long"
    )
    return counts.groupBy("holder").agg(F.sum("private").alias("private"))


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles, each with its sole owner or `_MULTIPLE_OWNERS`."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return shingles[starts], np.where(
        min_owner == max_owner, min_owner, _MULTIPLE_OWNERS
    )


def _verify_candidates(tiles: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return `child, parent` edges that connect the same components as the verified matches in each tile."""

    def build_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        roots = _component_roots(
            _pairwise_weighted_jaccard(tile["bag"].combine_chunks()) >= config.threshold
        )
        children = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {
                "child": tile["node"].take(children),
                "parent": tile["node"].take(roots[children]),
            }
        )

    return (
        tiles.groupBy("tile")
        .applyInArrow(build_edges, "child binary, parent binary")
        .where("child != parent")
    )


def _pairwise_weighted_jaccard(bags: pa.ListArray) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity matrix of a tile's bags. Only off-diagonal entries are valid."""
    sizes = bags.value_lengths().to_numpy().astype(np.int64)
    codes = bags.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    rows = segment_ids(lengths_to_offsets(sizes))[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    chunk_ids, columns = np.divmod(columns, _SHINGLES_PER_PRODUCT)
    overlap = np.zeros((len(bags), len(bags)))
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros((len(bags), columns[in_chunk].max() + 1), np.float32)
        incidence[rows[in_chunk], columns[in_chunk]] = 1
        overlap += incidence @ incidence.T
    return overlap / (sizes[:, None] + sizes - overlap)


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given an adjacency matrix."""
    roots = np.arange(len(adjacency))
    while (
        (
            min_roots := np.minimum(
                roots, np.where(adjacency, roots, len(roots)).min(axis=1)
            )
        )
        != roots
    ).any():
        roots = min_roots[min_roots]
    return roots
