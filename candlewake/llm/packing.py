"""Pack document pieces into as few training sequences as possible using swap-based local search.

Pieces are hash-partitioned into shards of a fixed target size, so every shard has the corpus's length
distribution. Each shard is initialized with best-fit decreasing. Underfull bins then move or swap pieces
whenever that increases the sum of squared bin loads, which gradually drains the least loaded bins.

Bins that remain underfull are repartitioned intact for another pass. The search stops after they have been
processed in a single shard, or when a pass reduces neither the sequence count nor the shard count, as happens
if no bin can be filled.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain, combinations_with_replacement, repeat
from math import inf
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from candlewake.session import materialize

# A bin is a list of piece lengths. Equal-length pieces are interchangeable until bins are mapped back to rows.
Bin = list[int]


def pack(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 16_384
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`. Pieces are contiguous from 0 within each sequence.

    `pieces` must have a `length` from 1 to `capacity`; any other length is an error. Other columns are
    preserved, except that `sequence_id` and `offset` are overwritten. Duplicate rows are packed separately,
    equal-length pieces are placed in input order, and empty input returns no rows.
    """
    piece = struct("*").alias("piece")
    row_id = monotonically_increasing_id().alias("row")
    indexed_df = materialize(pieces.drop("sequence_id", "offset").select(piece, row_id))
    pending_df = indexed_df.withColumn("sequence_id", lit(None).cast("long"))
    completed_dfs = []
    n_shards = -(-indexed_df.count() // shard_pieces)
    n_sequences = inf
    while n_shards > 1:
        packed_df = materialize(_pack_shards(pending_df, n_shards, capacity))
        completed_dfs.append(packed_df.where("NOT underfull"))
        pending_df = packed_df.where("underfull")
        is_first = col("offset") == 0
        is_underfull = col("underfull")
        n_bins, n_underfull, n_pending_pieces = packed_df.agg(
            *map(count_if, [is_first, is_first & is_underfull, is_underfull])
        ).first()
        next_n_shards = -(-n_pending_pieces // shard_pieces)
        if (next_n_shards, n_bins) == (n_shards, n_sequences):
            break
        n_shards, n_sequences = next_n_shards, n_underfull
    else:
        pending_df = _pack_shards(pending_df, 1, capacity)
    packed_df = reduce(lambda acc, df: acc.unionByName(df), completed_dfs, pending_df)
    return packed_df.select("piece.*", "sequence_id", "offset")


def _pack_shards(pieces: DataFrame, n_shards: int, capacity: int) -> DataFrame:
    """Run local search per shard, resuming from any existing assignments, and flag `underfull` sequences."""

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "ascending"), ("row", "ascending")])
        lengths = shard["length"].to_pylist()
        if not all(length and 0 < length <= capacity for length in lengths):
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        bins = improve_packing(
            _initial_bins(lengths, shard["sequence_id"].to_pylist(), capacity), capacity
        )
        packed_lengths = np.concatenate(bins)
        bin_starts = np.repeat(
            np.cumsum([0, *map(len, bins[:-1])]), list(map(len, bins))
        )
        shard_offsets = np.cumsum(packed_lengths) - packed_lengths
        shard = shard.take(np.argsort(np.argsort(packed_lengths, kind="stable")))
        sequence_ids = shard["row"].take(bin_starts)
        is_underfull = np.repeat(
            [sum(bin_) < capacity for bin_ in bins], list(map(len, bins))
        )
        assignments = {
            "sequence_id": sequence_ids,
            "offset": shard_offsets - shard_offsets[bin_starts],
            "underfull": is_underfull,
        }
        return pa.table({"piece": shard["piece"], "row": shard["row"], **assignments})

    shard_id = pmod(xxhash64(coalesce("sequence_id", "row")), lit(n_shards)).alias(
        "shard"
    )
    sharded_df = pieces.select(
        "piece", "row", "sequence_id", col("piece.length").alias("length"), shard_id
    )
    extra_columns = col("row").alias("offset"), lit(False).alias("underfull")
    schema = pieces.select("piece", "row", "sequence_id", *extra_columns).schema
    n_partitions = max(n_shards, pieces.sparkSession.sparkContext.defaultParallelism)
    return (
        sharded_df.repartition(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def _initial_bins(
    lengths: list[int], sequence_ids: list[int | None], capacity: int
) -> list[Bin]:
    if None in sequence_ids:
        return best_fit_decreasing(lengths, capacity)
    bins = defaultdict(list)
    for sequence_id, length in zip(sequence_ids, lengths):
        bins[sequence_id].append(length)
    return list(bins.values())


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and the `doc_ids` and `offsets` of its pieces."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids")
    columns = [
        ids,
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    ]
    return packed_df.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[Bin]:
    """Assign each length, in descending order, to the fullest bin that can fit it, or to a new bin."""
    bins, bins_by_load = [], _Shelves()
    for length in sorted(lengths, reverse=True):
        load = bins_by_load.largest(0, capacity - length)
        best_bin = bins_by_load.pop(load) if load else []
        if not best_bin:
            bins.append(best_bin)
        best_bin.append(length)
        bins_by_load.put(load + length, best_bin)
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Run swap passes until no swap improves the packing or the total free space is less than one bin.

    Bins with a few large pieces are the hardest to fill, so the first pass prioritizes by mean piece length.
    Later passes prioritize the fullest bins.
    """
    for priority in chain([fmean], repeat(sum)):
        underfull_bins = sorted(
            (bin_ for bin_ in bins if 0 < sum(bin_) < capacity),
            key=priority,
            reverse=True,
        )
        if sum(capacity - sum(bin_) for bin_ in underfull_bins) < capacity:
            break
        if not _run_swap_pass(underfull_bins, capacity) and priority is sum:
            break
    return [bin_ for bin_ in bins if bin_]


def _run_swap_pass(underfull_bins: list[Bin], capacity: int) -> bool:
    """Fill each bin in order by moving or swapping pieces from later bins. Return whether any bin changed.

    Ties favor swapping two pieces out for one in, which leaves small pieces available to fill other bins.
    """
    candidates, changed = _Shelves(), False
    ranked_combos = [
        (rank, combo)
        for rank, bin_ in enumerate(underfull_bins)
        for combo in _piece_combinations(bin_)
    ]
    for candidate in sorted(ranked_combos, key=lambda candidate: -len(candidate[1])):
        candidates.put(sum(candidate[1]), candidate)
    for rank, target in enumerate(underfull_bins):
        while target and (swap := _find_best_swap(target, candidates, capacity)):
            outgoing, size = swap
            source_rank, incoming = candidate = candidates.pop(size)
            source = underfull_bins[source_rank]
            if source_rank <= rank or any(
                source.count(length) < incoming.count(length) for length in incoming
            ):
                continue
            # The sum of squared loads increases iff the target's new load exceeds the source's old load.
            if sum(target) + size - sum(outgoing) <= sum(source):
                candidates.put(size, candidate)
                break
            _move_pieces(outgoing, target, source)
            _move_pieces(incoming, source, target)
            changed = True
    return changed


def _find_best_swap(
    target: Bin, candidates: "_Shelves", capacity: int
) -> tuple[tuple[int, ...], int] | None:
    """Return the outgoing pieces (possibly empty) and incoming size that most increase the bin's load, or None."""
    free_space = capacity - sum(target)
    gain = 0
    best_swap = None
    for outgoing in (*_piece_combinations(target), ()) if free_space else ():
        if size := candidates.largest(sum(outgoing) + gain, sum(outgoing) + free_space):
            gain = size - sum(outgoing)
            best_swap = (outgoing, size)
    return best_swap


def _piece_combinations(bin_: Bin) -> Iterator[tuple[int, ...]]:
    """Yield each distinct pair of piece lengths in a bin, then each distinct single length."""
    lengths = sorted(set(bin_))
    yield from (
        (a, b)
        for a, b in combinations_with_replacement(lengths, 2)
        if a != b or bin_.count(a) > 1
    )
    yield from ((length,) for length in lengths)


def _move_pieces(lengths: tuple[int, ...], source: Bin, target: Bin) -> None:
    for length in lengths:
        source.remove(length)
        target.append(length)


class _Shelves:
    """Stacks of items keyed by positive size, with a bitmask tracking which stacks are non-empty."""

    def __init__(self) -> None:
        self._stacks: dict[int, list] = defaultdict(list)
        self._stocked = 0

    def put(self, size: int, item: object) -> None:
        self._stacks[size].append(item)
        self._stocked |= 1 << size

    def pop(self, size: int):
        if len(self._stacks[size]) == 1:
            self._stocked ^= 1 << size
        return self._stacks[size].pop()

    def largest(self, lower: int, upper: int) -> int:
        """Return the largest available size with `lower < size <= upper`, or 0 if there is none."""
        size = (self._stocked & (2 << upper) - 1).bit_length() - 1
        return size if size > lower else 0
