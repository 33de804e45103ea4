"""Words and their hashes as flat arrays, for the steps that run inside tasks.

A word is a run of characters other than ASCII white space. Ragged data is held as one flat array with
`bounds`, so that item i owns the places from `bounds[i]` up to `bounds[i + 1]`.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator: its increment, and the multipliers of its finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_CHUNK_SIZE = 1024 * 1024


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with about a million bytes or items in `column`, which bounds working memory."""
    for batch in batches:
        size_of = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        ends = np.cumsum(size_of(batch[column]).to_numpy() + 64)
        cuts = np.flatnonzero(np.diff(ends // _CHUNK_SIZE, prepend=-1))
        for start, stop in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, stop - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers whose outputs look independent."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """An index below `buckets` for each hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).view(
        np.int64
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each place, the item that owns it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_positions(bounds: np.ndarray) -> np.ndarray:
    """For each place, how many places of the same item come before it."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def segment_sum(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each item's values, which is 0 for an item that has none."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries that are not null, and their bounds."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    data, bounds = to_byte_buffer(strings)
    placed = (segment_positions(bounds) << 8 | data).view(np.uint64)
    return mix64(segment_sum(mix64(placed + GOLDEN_GAMMA), bounds, np.uint64))


@dataclass(frozen=True)
class Words:
    """The words of some texts, each as an index into their common vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        parts = pc.ascii_split_whitespace(texts)
        filled = pc.binary_length(parts.flatten()).to_numpy() > 0
        encoded = parts.flatten().filter(filled).dictionary_encode()
        counts = segment_sum(
            filled, lengths_to_offsets(parts.value_lengths().to_numpy())
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def grams(self, *lengths: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every run of so many words within a text, and the text that each lies in."""
        words = hash_strings(self.vocabulary)[self.codes]
        owners = segment_ids(self.bounds)
        hashes, texts = [], []
        for length in lengths:
            count = max(len(words) - length + 1, 0)
            rolled = words[:count]
            for shift in range(1, length):
                rolled = rolled * GOLDEN_GAMMA + words[shift : shift + count]
            inside = owners[:count] == owners[length - 1 :]
            hashes.append(mix64(rolled[inside]))
            texts.append(owners[:count][inside])
        return np.concatenate(hashes), np.concatenate(texts)
