"""Two separate feature views of a document: text content and page metadata."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlewake.llm.words import (
    Words,
    hash_to_bucket,
    to_byte_buffer,
    hash_strings,
    mix64,
    segment_ids,
    segment_positions,
    segment_sum,
)

_WORD_BUCKETS, _PAIR_BUCKETS = 128, 192
_ORIGIN_BUCKETS = {"source": 32, "lang": 8}
_WORD_TYPE_PATTERNS = (r"\p{Ll}", r"\p{Lu}", r"\pN", r"[^\pL\pN.,]", r"[.?!]$")

CONTENT_WIDTH = _WORD_BUCKETS + _PAIR_BUCKETS
METADATA_WIDTH = sum(_ORIGIN_BUCKETS.values()) + len(_WORD_TYPE_PATTERNS) + 6


def build_feature_views(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Build `content` and `metadata` feature matrices from non-null `text, lang, source, n_chars` columns.

    Features are quantized to uint8, which keeps the feature table much smaller than the texts.
    """
    words = Words.of(batch["text"])
    views = {
        "content": _content_features(batch["text"], words),
        "metadata": _metadata_features(batch, words),
    }
    return {
        name: np.rint(255 * np.clip(view, 0, 1)).astype(np.uint8)
        for name, view in views.items()
    }


def _content_features(texts: pa.Array, words: Words) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed words and hashed byte bigrams."""

    def compute_sqrt_frequencies(
        doc_indices: np.ndarray, buckets: np.ndarray, n_buckets: int
    ) -> np.ndarray:
        counts = np.bincount(
            doc_indices * n_buckets + buckets, minlength=len(texts) * n_buckets
        ).reshape(-1, n_buckets)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    word_buckets = (
        1
        + hash_to_bucket(hash_strings(words.vocabulary), _WORD_BUCKETS - 1)[words.codes]
    )
    # Bucket 0 is reserved for any word that repeats the previous word.
    word_buckets[
        (words.codes == np.roll(words.codes, 1)) & (segment_positions(words.bounds) > 0)
    ] = 0
    data, bounds = to_byte_buffer(texts)
    next_bytes = np.roll(data, -1)
    next_bytes[bounds[bounds > 0] - 1] = ord(" ")
    pair_buckets = hash_to_bucket(
        mix64(np.arange(1 << 16, dtype=np.uint64)), _PAIR_BUCKETS
    ).astype(np.uint8)
    word_features = compute_sqrt_frequencies(
        segment_ids(words.bounds), word_buckets, _WORD_BUCKETS
    )
    pair_features = compute_sqrt_frequencies(
        segment_ids(bounds),
        pair_buckets[data.astype(np.uint16) << 8 | next_bytes],
        _PAIR_BUCKETS,
    )
    return np.hstack([word_features, pair_features])


def _metadata_features(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """Return layout, source and language features, which do not depend on the specific words used."""
    n_words = np.maximum(words.counts, 1)
    doc_indices = segment_ids(words.bounds)

    def mean_over_words(vocab_values: pa.Array) -> np.ndarray:
        return (
            segment_sum(np.asarray(vocab_values)[words.codes], words.bounds) / n_words
        )

    doc_word_keys = np.sort(doc_indices << 32 | words.codes)
    n_distinct_words = np.bincount(
        doc_word_keys[np.diff(doc_word_keys, prepend=-1) != 0] >> 32,
        minlength=len(batch),
    )
    n_lines = pc.count_substring(batch["text"], "\n").to_numpy() + 1
    layout_features = [
        np.log1p(np.maximum(batch["n_chars"].to_numpy(), 0)) / 16,
        np.log1p(words.counts) / 14,
        np.log1p(words.counts / n_lines) / 10,
        mean_over_words(pc.utf8_length(words.vocabulary)) / 20,
        n_distinct_words / n_words,
        np.log1p(n_distinct_words) / np.log1p(n_words),
        *(
            mean_over_words(pc.match_substring_regex(words.vocabulary, pattern))
            for pattern in _WORD_TYPE_PATTERNS
        ),
    ]
    origin_features = [
        np.eye(n_buckets)[hash_to_bucket(hash_strings(batch[name]), n_buckets)]
        for name, n_buckets in _ORIGIN_BUCKETS.items()
    ]
    return np.column_stack([*layout_features, *origin_features])
