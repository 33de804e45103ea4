"""BagMinHash signatures for bags (multisets) of word shingles.

Implements Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). Each unit of a
shingle's weight has a Poisson process whose points are assigned to random signature slots, and each slot
keeps its minimum point. Two bags then match in a slot with probability equal to their weighted Jaccard
similarity. Units are never enumerated: one process represents a range of units, and is split only when
one of its points is small enough to affect the signature.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from candlewake.llm.words import (
    GOLDEN_GAMMA,
    Words,
    lengths_to_offsets,
    hash_to_bucket,
    hash_strings,
    mix64,
    segment_ids,
    segment_positions,
)


@dataclass(frozen=True)
class Bags:
    """The distinct shingle hashes and their counts for each text in a batch."""

    shingles: np.ndarray
    weights: np.ndarray
    owners: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build one bag per text. A text with fewer than `shingle_size` words, even if empty, becomes one shingle."""
        words = Words.of(texts)
        shingle_counts = np.maximum(words.counts - shingle_size + 1, 1)
        offsets = lengths_to_offsets(shingle_counts)
        short_indices = np.flatnonzero(words.counts < shingle_size)
        short_texts = [
            b" ".join(text.split())
            for text in texts.take(short_indices).cast(pa.binary()).to_pylist()
        ]
        hashes, _ = words.grams(shingle_size)
        hashes = np.insert(
            hashes,
            offsets[short_indices] - np.arange(len(short_indices)),
            hash_strings(pa.array(short_texts, pa.binary())),
        )
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:stop].sort()
        is_run_start = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts],
            np.diff(run_starts, append=len(hashes)),
            segment_ids(offsets)[run_starts],
            shingle_counts,
        )

    def as_sets(self) -> pa.Array:
        """Encode each bag as a set with one hash per occurrence, so bag intersection becomes set intersection."""
        occurrence_indices = segment_positions(lengths_to_offsets(self.weights)).view(
            np.uint64
        )
        members = (
            np.repeat(self.shingles, self.weights) + occurrence_indices * GOLDEN_GAMMA
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(self.totals).astype(np.int32), members.view(np.int64)
        )


class _Processes(NamedTuple):
    """A batch of Poisson processes, each covering the weight range `[low, low + width)` of one shingle."""

    element: np.ndarray
    low: np.ndarray
    width: np.ndarray
    point: np.ndarray
    state: np.ndarray

    @classmethod
    def started(
        cls,
        bags: Bags,
        element: np.ndarray,
        low: np.ndarray,
        width: np.ndarray,
        at: np.ndarray,
    ) -> "_Processes":
        """Start processes at time `at`, seeded only by shingle and range so all bags generate the same points."""
        state = mix64(
            bags.shingles[element] + (2 * low + width).view(np.uint64) * GOLDEN_GAMMA
        )
        return cls(element, low, width, at + _exponential(state) / width, state)

    @classmethod
    def joined(cls, *batches: "_Processes") -> "_Processes":
        return cls(*map(np.concatenate, zip(*batches)))

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return (
            self
            if len(indices) == len(mask)
            else _Processes(*(column[indices] for column in self))
        )

    def advanced(self) -> "_Processes":
        state = mix64(self.state + GOLDEN_GAMMA)
        return self._replace(
            point=self.point + _exponential(state) / self.width, state=state
        )

    def halved(self, bags: Bags) -> tuple["_Processes", "_Processes"]:
        """Split each range in half. A random half keeps the current point, and the other restarts from it."""
        state = mix64(self.state + GOLDEN_GAMMA)
        width = self.width // 2
        is_upper = hash_to_bucket(state, 2)
        selected_half = _Processes(
            self.element, self.low + is_upper * width, width, self.point, mix64(state)
        )
        return selected_half, _Processes.started(
            bags, self.element, self.low + (1 - is_upper) * width, width, self.point
        )


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Return the minimum point per bag and slot, as a matrix of 64-bit values for equality comparison.

    Points are generated up to a threshold that usually fills every slot. Bags with an empty slot are
    retried with the threshold doubled.
    """
    min_points = np.full((len(bags.totals), num_slots), np.inf)
    thresholds = num_slots * (math.log(num_slots) + 2) / bags.totals
    while (has_empty_slot := np.isinf(min_points).any(axis=1)).any():
        processes = _top_level_processes(
            bags, np.flatnonzero(has_empty_slot[bags.owners])
        )
        while len(processes.point):
            processes = processes.where(
                processes.point < thresholds[bags.owners[processes.element]]
            )
            processes = processes.where(processes.low < bags.weights[processes.element])
            leaves = processes.where(processes.width == 1)
            flat_indices = bags.owners[leaves.element] * num_slots + hash_to_bucket(
                leaves.state * GOLDEN_GAMMA, num_slots
            )
            np.minimum.at(min_points.reshape(-1), flat_indices, leaves.point)
            processes = _Processes.joined(
                leaves.advanced(), *processes.where(processes.width > 1).halved(bags)
            )
        thresholds = thresholds * 2
    return min_points.view(np.uint64)


def _top_level_processes(bags: Bags, elements: np.ndarray) -> _Processes:
    """Create a root process for each of the ranges 0-1, 1-2, 2-4, 4-8, ... that starts below a shingle's weight."""
    batches, low = [], 0
    while len(elements := elements[bags.weights[elements] > low]):
        lows = np.full_like(elements, low)
        widths = np.full_like(elements, max(low, 1))
        batches.append(
            _Processes.started(bags, elements, lows, widths, at=np.zeros(len(elements)))
        )
        low += max(low, 1)
    return _Processes.joined(*batches)


def _exponential(state: np.ndarray) -> np.ndarray:
    return -np.log(((state >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52)
