"""Allocate each source's blocks to shards using only counts, with the same distribution as a global random shuffle.

Each tree node holds a range of shards and its block count per source. The left child takes a multivariate
hypergeometric sample of those blocks and the right child takes the remainder, so every source's quota is met
exactly and shard sizes differ by at most one block. Randomness is derived from hashes of the node, which
makes results deterministic across reruns and task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    floor,
    greatest,
    inline_outer,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

# Number of tree levels expanded per stage before the nodes are repartitioned across the cluster.
_LEVELS_PER_STAGE = 5


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Allocate `quotas` (`source_id, blocks`) to shards, returning `shard, source_id, first, blocks`.

    Each row assigns a shard `blocks` consecutive slots of a source, starting at `first`. A source's slots are
    numbered from 0, and each belongs to exactly one shard.
    """
    share = _share_struct(col("source_id"), lit(0), col("blocks"))
    nodes = quotas.where("blocks > 0").agg(
        array_sort(collect_list(share)).alias("shares")
    )
    nodes = nodes.select(
        lit(0).cast("long").alias("shard"),
        lit(shards).cast("long").alias("width"),
        "shares",
    )
    for level in range((shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "shard"
            )
        nodes = _split_nodes(nodes, seed)
    return nodes.select("shard", inline_outer("shares")).where("blocks > 0")


def hypergeometric(
    successes: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the `successes` among `total` items appear in `draws` draws without replacement.

    Uses the Gumbel-max trick in a single pass: accumulate the log ratios of consecutive probabilities and keep
    the count with the largest log probability plus Gumbel noise. Only tails that Hoeffding's bound puts below
    1e-21 are truncated.
    """
    mean = draws.cast("double") * successes / greatest(total, lit(1))
    max_deviation = 5 * sqrt(least(successes, draws)) + 1
    low = greatest(lit(0), draws + successes - total, floor(mean - max_deviation))
    high = least(successes, draws, ceil(mean + max_deviation))

    def update_best(state: Column, count: Column) -> Column:
        pmf_ratio = (
            (successes - count + 1)
            / count
            * (draws - count + 1)
            / (total - successes - draws + count)
        )
        log_weight = when(state["weight"].isNull(), 0.0).otherwise(
            state["weight"] + log(pmf_ratio)
        )
        uniform = (shiftrightunsigned(xxhash64(seed, count), 12) + 0.5) / 2**52
        candidate = struct(
            (log_weight - log(-log(uniform))).alias("score"), count.alias("count")
        )
        return struct(
            log_weight.alias("weight"), greatest(state["best"], candidate).alias("best")
        )

    initial_state = lit(None).cast(
        "struct<weight: double, best: struct<score: double, count: bigint>>"
    )
    return aggregate(sequence(low, high), initial_state, update_best)["best"]["count"]


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node into two children. A single-shard node has no left child and passes through unchanged."""
    total = aggregate(
        "shares.blocks", lit(0).cast("long"), lambda acc, blocks: acc + blocks
    )
    sized_nodes = nodes.withColumns({"total": total, "half": expr("width div 2")})
    draws = expr("total div width * half + least(total % width, half)")

    def draw(state: Column, share: Column) -> Column:
        """Sample one source's count, which is hypergeometric conditional on the preceding sources' counts."""
        node_seed = xxhash64(lit(seed), "shard", "width", share["source_id"])
        sampled_count = hypergeometric(
            share["blocks"], state["total"], state["wanted"], node_seed
        )

        def update_state(count: Column) -> Column:
            counts = concat(state["counts"], array(count))
            return _state_struct(
                state["total"] - share["blocks"], state["wanted"] - count, counts
            )

        # Bind the sample to a lambda argument so it is evaluated once rather than at every reference.
        return transform(array(sampled_count), update_state)[0]

    def split(state: Column) -> Column:
        left = zip_with(
            "shares",
            state["counts"],
            lambda s, n: _share_struct(s.source_id, s.first, n),
        )
        right = zip_with(
            "shares",
            state["counts"],
            lambda s, n: _share_struct(s.source_id, s.first + n, s.blocks - n),
        )
        shard, half = col("shard"), col("half")
        return array(
            _node_struct(shard, half, left),
            _node_struct(shard + half, col("width") - half, right),
        )

    children = aggregate(
        "shares",
        _state_struct(col("total"), draws, array().cast("array<bigint>")),
        draw,
        split,
    )
    return sized_nodes.select(inline_outer(children)).where(size("shares") > 0)


def _state_struct(total: Column, draws: Column, counts: Column) -> Column:
    return struct(total.alias("total"), draws.alias("wanted"), counts.alias("counts"))


def _share_struct(source_id: Column, first_slot: Column, blocks: Column) -> Column:
    return struct(
        source_id.alias("source_id"),
        first_slot.cast("long").alias("first"),
        blocks.cast("long").alias("blocks"),
    )


def _node_struct(shard: Column, width: Column, shares: Column) -> Column:
    non_empty_shares = F.filter(shares, lambda share: share["blocks"] > 0)
    return struct(
        shard.alias("shard"), width.alias("width"), non_empty_shares.alias("shares")
    )
