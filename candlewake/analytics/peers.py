"""Approximate nearest-neighbor search for the symbols with the most correlated daily returns.

An all-pairs comparison is quadratic, so each iteration sorts symbols by a locality-sensitive key and
compares them only within blocks of bounded size. To measure quality, the exact top peers of a fixed-size
audit sample are computed in one linear scan, and the search iterates until its results for that sample
are within tolerance. The block size grows only when progress stalls, and the search fails if it also
stalls at the maximum block size. Reported correlations are always exact.
"""

import math
from collections.abc import Iterable, Iterator
from datetime import date
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    datediff,
    desc,
    lit,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from candlewake.functions.numbers import clip
from candlewake.operators.series import compute_daily_returns
from candlewake.session import Scratch, materialize

_PAIRS_SCHEMA = "symbol string, peer string, correlation double"
_AUDIT_SAMPLE_SIZE = 512
_NUM_ANCHORS = 256
_MAX_BLOCK_ROWS = 65_536
_MIN_GAIN = 0.1  # minimum fraction of the correlation gap that an iteration must close
_TILE_CELLS = 4_000_000


def correlated_peers(
    bars: DataFrame,
    first: date,
    last: date,
    peers: int = 5,
    tolerance: float = 0.02,
    block_rows: int = 128,
) -> DataFrame:
    """Return each symbol's top peers between `first` and `last` as `symbol, place, peer, correlation`.

    The audit sample's mean correlation is within `tolerance` of the result of an exact search.
    """
    return nearest_peers(
        materialize(return_vectors(bars, first, last)), peers, tolerance, block_rows
    )


def return_vectors(
    bars: DataFrame,
    first: date,
    last: date,
    clip_limit: float = 0.1,
    min_nonzero_days: int = 60,
) -> DataFrame:
    """Build mean-centered, unit-length return vectors, so that dot products are correlations.

    Vectors have one value per calendar day. Returns are clipped to `clip_limit` and missing days are filled
    with 0. Symbols with fewer than `min_nonzero_days` nonzero returns, or with zero variance, are excluded.
    """
    num_days = (last - first).days + 1
    returns = compute_daily_returns(bars).where(
        col("bar_date").between(first, last) & (col("log_return") != 0)
    )
    sparse_entry = struct(
        datediff("bar_date", lit(first)).alias("day"),
        clip("log_return", clip_limit).alias("size"),
    )
    sparse_vectors = returns.groupBy("symbol").agg(
        collect_list(sparse_entry).alias("moves")
    )
    has_variance = (size("moves") < num_days) | (
        array_min("moves.size") < array_max("moves.size")
    )

    def densify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            day_indices, values = (
                field.to_numpy() for field in batch["moves"].flatten().flatten()
            )
            matrix = np.zeros((batch.num_rows, num_days))
            matrix[batch["moves"].value_parent_indices().to_numpy(), day_indices] = (
                values
            )
            matrix -= matrix.mean(axis=1, keepdims=True)
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
            yield pa.record_batch(
                {"symbol": batch["symbol"], "vector": pa.array(list(matrix))}
            )

    eligible_vectors = sparse_vectors.where(
        (size("moves") >= min_nonzero_days) & has_variance
    )
    return eligible_vectors.mapInArrow(densify, "symbol string, vector array<double>")


def nearest_peers(
    vectors: DataFrame, peers: int, tolerance: float, block_rows: int
) -> DataFrame:
    """Run the search used by `correlated_peers` on any `symbol, vector` DataFrame of unit vectors."""
    num_vectors = vectors.count()
    block_rows = max(block_rows, 4 * peers)
    if num_vectors < 2:
        return _top_k_peers(
            _pairs_within_blocks(vectors.limit(0), block_rows, peers), peers
        )

    audited = _sample_vectors(vectors, _AUDIT_SAMPLE_SIZE, seed=0)
    exact_pairs = vectors.mapInArrow(
        partial(_brute_force_top_pairs, audited, peers), _PAIRS_SCHEMA
    )
    target_correlation = (
        _top_k_peers(exact_pairs, peers).agg(avg("correlation")).first()[0]
    )
    is_audited = xxhash64("symbol", lit(0)) <= xxhash64(
        lit(audited["symbol"][-1].as_py()), lit(0)
    )

    top_peers = None
    gap = math.inf
    scratch = Scratch(vectors.sparkSession)
    for seed in count(1):
        anchors = _to_matrix(_sample_vectors(vectors, _NUM_ANCHORS, seed))
        keyed = vectors.mapInArrow(
            partial(_add_anchor_sort_key, anchors),
            "symbol string, vector array<double>, location bigint",
        )
        sort_keys = ["location", xxhash64("symbol", lit(seed))]
        ordered = keyed.repartitionByRange(
            math.ceil(num_vectors / block_rows / 2), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        pairs = _pairs_within_blocks(ordered, block_rows, peers)
        previous_scratch = scratch
        scratch = Scratch(vectors.sparkSession)
        top_peers = scratch.table(
            _top_k_peers(
                (
                    pairs
                    if top_peers is None
                    else pairs.unionByName(top_peers.drop("place"))
                ),
                peers,
            )
        )
        previous_scratch.free()

        num_rows, audit_correlation = top_peers.agg(
            F.count("*"), avg(when(is_audited, col("correlation")))
        ).first()
        previous_gap = gap
        gap = target_correlation - audit_correlation
        if num_rows == num_vectors * min(peers, num_vectors - 1) and gap <= tolerance:
            return top_peers
        if gap >= previous_gap - _MIN_GAIN * abs(previous_gap):
            if block_rows >= min(num_vectors, _MAX_BLOCK_ROWS):
                raise RuntimeError(
                    f"the search for peers has stopped improving, {gap:.3f} short of the best"
                )
            block_rows *= 2


def _sample_vectors(vectors: DataFrame, rows: int, seed: int) -> pa.Table:
    """Collect a fixed-size sample of symbols and their vectors, small enough to send to every task."""
    return vectors.orderBy(xxhash64("symbol", lit(seed))).limit(rows).toArrow()


def _top_k_peers(pairs: DataFrame, peers: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("correlation"), "peer")
    )
    unique_pairs = pairs.groupBy("symbol", "peer").agg(
        F.max("correlation").alias("correlation")
    )
    return unique_pairs.select(
        "symbol", rank.alias("place"), "peer", "correlation"
    ).where(col("place") <= peers)


def _pairs_within_blocks(ordered: DataFrame, block_rows: int, peers: int) -> DataFrame:
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, block_rows):
            yield from _top_pairs(block, block, peers)

    return ordered.select("symbol", "vector").mapInArrow(compare, _PAIRS_SCHEMA)


def _brute_force_top_pairs(
    audited: pa.Table, peers: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _top_pairs(audited, pa.table(batch), peers)


def _add_anchor_sort_key(
    anchors: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a sort key encoding each vector's three nearest anchors, after removing the common market component."""
    centered_anchors = anchors - anchors.mean(axis=0)
    for batch in batches:
        nearest = np.argsort(-_to_matrix(batch) @ centered_anchors.T, axis=1)[:, :3]
        sort_key = np.ravel_multi_index(nearest.T, [len(anchors)] * nearest.shape[1])
        yield batch.append_column("location", pa.array(sort_key))


def _blocks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Yield consecutive blocks of `rows` rows. The last one includes the remainder to avoid an undersized block."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while buffer.num_rows >= 2 * rows:
            yield buffer.slice(0, rows)
            buffer = buffer.slice(rows)
    if buffer is not None:
        yield buffer


def _top_pairs(
    queries: pa.Table, candidates: pa.Table, peers: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top candidates, excluding self-matches. Queries are tiled to bound memory use."""
    matrix = _to_matrix(candidates)
    top_k = min(peers + 1, candidates.num_rows)
    for tile in queries.to_batches(max(1, _TILE_CELLS // candidates.num_rows)):
        tile_matrix = _to_matrix(tile)
        candidate_indices = np.argpartition(tile_matrix @ matrix.T, -top_k, axis=1)[
            :, -top_k:
        ].ravel()
        query_indices = np.repeat(np.arange(tile.num_rows), top_k)
        # Recompute each dot product separately so that identical vectors tie exactly, regardless of their block.
        correlations = (
            (tile_matrix[query_indices] * matrix[candidate_indices])
            .sum(axis=1)
            .clip(-1, 1)
        )
        symbol = tile["symbol"].take(query_indices)
        peer = candidates["symbol"].take(candidate_indices)
        pairs = pa.table({"symbol": symbol, "peer": peer, "correlation": correlations})
        yield from pairs.filter(pc.not_equal(symbol, peer)).to_batches()


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(rows.num_rows, -1)
