"""A document classifier that runs over sliding windows of words.

The recurrent network's input for each word is a word embedding, a character embedding (the sum over its
hashed character n-grams), and the class log-count ratios of both. The ratios make it possible to train on
a few dozen positive examples (Wang and Manning, "Baselines and Bigrams", 2012).

Window logits are max-pooled per text, so a short passage is not diluted by a long text, and a small penalty
for the number of windows is subtracted. Accordingly, each training epoch selects every example's
highest-scoring window and trains on it.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlewake.llm.recurrent import Adam, Weights, forward, initial_weights, sigmoid
from candlewake.llm.words import (
    GOLDEN_GAMMA,
    Words,
    lengths_to_offsets,
    hash_to_bucket,
    to_byte_buffer,
    hash_strings,
    segment_ids,
    segment_positions,
)

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”‘’¡¿…"
_GRAM_BYTES, _STEM_BYTES = 5, 8
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_COUNT_BUCKETS = 1 << 20
_EMBEDDING_BUCKETS = 1 << 16
_WINDOWS_PER_PASS = 512
_FOLDS = 8
# Additive smoothing for both classes, which limits the influence of rare features.
_PSEUDO_COUNT = 2
# Probability that a negative text is mislabelled as positive.
_LABEL_NOISE = 0.05
_EMBEDDING_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class Architecture:
    """Model and training hyperparameters. `window` and `stride` are measured in words."""

    window: int = 80
    stride: int = 68
    embedding: int = 6
    hidden: int = 8
    epochs: int = 5
    steps_per_epoch: int = 40
    batch: int = 64
    seed: int = 0


@dataclass(frozen=True)
class _Encoded:
    """Texts encoded as windows of terms. A term is a lowercased word with surrounding punctuation stripped.

    `windows` has one column of term IDs per window, padded with -1, and `bounds` holds each text's window
    offsets. A term's features are its own hash bucket followed by the buckets of its character features.
    """

    windows: np.ndarray
    bounds: np.ndarray
    features: np.ndarray
    feature_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, config: Architecture) -> "_Encoded":
        words = Words.of(texts)
        terms = pc.utf8_lower(
            pc.utf8_trim(words.vocabulary, _PUNCTUATION)
        ).dictionary_encode()
        term_ids = np.append(terms.indices.to_numpy()[words.codes], np.int32(-1))
        offsets = lengths_to_offsets(
            1 + -(-np.maximum(words.counts - config.window, 0) // config.stride)
        )
        text_ids = segment_ids(offsets)
        positions = (
            words.bounds[text_ids]
            + segment_positions(offsets) * config.stride
            + np.arange(config.window)[:, None]
        )
        return cls(
            term_ids[np.where(positions < words.bounds[text_ids + 1], positions, -1)],
            offsets,
            *_extract_term_features(terms.dictionary)
        )

    @classmethod
    def joined(cls, parts: list["_Encoded"]) -> "_Encoded":
        """Concatenate `parts`, offsetting term IDs so that their vocabularies stay separate."""
        term_offsets = lengths_to_offsets(
            [len(part.feature_bounds) - 1 for part in parts]
        ).tolist()
        return cls(
            np.hstack(
                [
                    np.where(part.windows < 0, -1, part.windows + offset)
                    for part, offset in zip(parts, term_offsets)
                ]
            ),
            lengths_to_offsets(
                np.concatenate([np.diff(part.bounds) for part in parts])
            ),
            np.concatenate([part.features for part in parts]),
            lengths_to_offsets(
                np.concatenate([np.diff(part.feature_bounds) for part in parts])
            ),
        )

    @property
    def allowances(self) -> np.ndarray:
        """The length penalty for each text, since a maximum over more windows tends to be higher by chance."""
        return np.log(np.diff(self.bounds), dtype=np.float32) / 2

    def counts(self, labels: np.ndarray) -> np.ndarray:
        """For each class and feature, sum the document frequencies of the terms with that feature."""
        text_term_keys = np.sort(
            (segment_ids(self.bounds) << 32 | self.windows)[self.windows >= 0]
        )
        text_ids, term_ids = np.divmod(
            text_term_keys[np.diff(text_term_keys, prepend=-1) != 0], 1 << 32
        )
        features_per_term = np.diff(self.feature_bounds)
        doc_freqs = [
            np.bincount(
                term_ids[labels[text_ids] == label], minlength=len(features_per_term)
            )
            for label in (0, 1)
        ]
        return np.float32(
            [
                np.bincount(
                    self.features, np.repeat(freqs, features_per_term), _COUNT_BUCKETS
                )
                for freqs in doc_freqs
            ]
        )

    def features_of(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets = lengths_to_offsets(
            self.feature_bounds[term_ids + 1] - self.feature_bounds[term_ids]
        )
        return (
            self.features[
                self.feature_bounds[term_ids][segment_ids(offsets)]
                + segment_positions(offsets)
            ],
            offsets,
        )


def _extract_term_features(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each term, its stem and its space-padded byte n-grams. Return the buckets and per-term offsets."""
    padded = pc.ascii_rpad(pc.binary_join_element_wise("", terms, "", " "), _GRAM_BYTES)
    data, byte_offsets = to_byte_buffer(padded)
    starts = byte_offsets[:-1]
    lengths = np.diff(byte_offsets)
    byte_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    offsets = lengths_to_offsets(lengths - _GRAM_BYTES + 3)
    hashes = (
        byte_windows[
            np.repeat(starts - 2, np.diff(offsets)) + segment_positions(offsets)
        ]
        & _BYTE_PREFIX_MASKS[_GRAM_BYTES]
    ) * GOLDEN_GAMMA
    hashes[offsets[:-1]] = hash_strings(terms)
    hashes[offsets[:-1] + 1] = (
        byte_windows[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, _STEM_BYTES)]
    ) * ~GOLDEN_GAMMA
    return hash_to_bucket(hashes, _COUNT_BUCKETS).astype(np.int32), offsets


def _log_ratio_features(ratios: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each term's own log-count ratio and the maximum over its n-grams. Modifies `ratios` in place."""
    term_ratios = ratios[offsets[:-1]]
    ratios[offsets[:-1]] = 0
    return np.stack([term_ratios, np.maximum.reduceat(ratios, offsets[:-1])])


@dataclass(frozen=True)
class WindowNetwork:
    """A trained model. It takes about 4 MB regardless of the training data."""

    shape: Architecture
    weights: Weights
    embeddings: np.ndarray
    ratios: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        encoded = _Encoded.of(texts, self.shape)
        ratio_features = _log_ratio_features(
            self.ratios[encoded.features].astype(np.float32), encoded.feature_bounds
        )
        max_logits = np.maximum.reduceat(
            self._logits(encoded, ratio_features), encoded.bounds[:-1]
        )
        return sigmoid((max_logits - encoded.allowances).astype(float))

    def _vectors(
        self, features: np.ndarray, offsets: np.ndarray, ratio_features: np.ndarray
    ) -> np.ndarray:
        """Build the input vectors: one column per term, plus a final zero column for padding."""
        buckets = features % _EMBEDDING_BUCKETS
        starts = offsets[:-1]
        word_embeddings = self.embeddings[:, buckets[starts]]
        char_embeddings = (
            np.stack(
                [np.add.reduceat(table[buckets], starts) for table in self.embeddings]
            )
            - word_embeddings
        )
        vectors = np.vstack(
            [
                word_embeddings,
                char_embeddings / np.sqrt(np.diff(offsets) - 1, dtype=np.float32),
                ratio_features,
            ]
        )
        return np.pad(vectors, ((0, 0), (0, 1)))

    def _logits(self, encoded: _Encoded, ratio_features: np.ndarray) -> np.ndarray:
        vectors = self._vectors(
            encoded.features, encoded.feature_bounds, ratio_features
        )
        logits = []
        for start in range(0, encoded.bounds[-1], _WINDOWS_PER_PASS):
            windows = encoded.windows[:, start : start + _WINDOWS_PER_PASS]
            logits.append(
                forward(
                    self.weights,
                    vectors.take(windows, axis=1).swapaxes(0, 1),
                    windows >= 0,
                )[0]
            )
        return np.concatenate(logits)

    def _learn(
        self,
        encoded: _Encoded,
        ratio_features: np.ndarray,
        window_ids: np.ndarray,
        labels: np.ndarray,
    ) -> Weights:
        """Apply an SGD step to the embeddings used in `window_ids`, and return the other weights' gradients."""
        windows = encoded.windows[:, window_ids]
        mask = windows >= 0
        term_ids, local_ids = np.unique(windows[mask], return_inverse=True)
        local_windows = np.full_like(windows, -1)
        local_windows[mask] = local_ids
        features, offsets = encoded.features_of(term_ids)
        vectors = self._vectors(features, offsets, ratio_features[:, term_ids])
        logits, backward = forward(
            self.weights, vectors.take(local_windows, axis=1).swapaxes(0, 1), mask
        )
        probs = sigmoid(
            logits
            - encoded.allowances[
                np.searchsorted(encoded.bounds, window_ids, "right") - 1
            ]
        )
        soft_labels = labels * probs / (probs + _LABEL_NOISE * (1 - probs))
        gradients, d_inputs = backward((probs - soft_labels) / len(labels))

        buckets = features % _EMBEDDING_BUCKETS
        feature_term_ids = segment_ids(offsets)
        embedding_dim = self.shape.embedding
        d_vectors = [
            np.bincount(local_ids, d_inputs[:, dim][mask], len(term_ids))
            for dim in range(2 * embedding_dim)
        ]
        for dim, table in enumerate(self.embeddings):
            d_features = (
                d_vectors[embedding_dim + dim] / np.sqrt(np.diff(offsets) - 1)
            )[feature_term_ids]
            d_features[offsets[:-1]] = d_vectors[dim]
            np.subtract.at(
                table,
                buckets,
                (_EMBEDDING_LEARNING_RATE * d_features).astype(np.float32),
            )
        return gradients


def train(
    texts: pa.Array, labels: np.ndarray, config: Architecture = Architecture()
) -> WindowNetwork:
    """Train a network on texts of both classes. Deterministic for the same examples in the same order."""
    rng = np.random.default_rng(config.seed)
    encoded, ratio_features, ratios = _cross_fit(texts, labels, config)
    weights = initial_weights(2 * config.embedding + 2, config.hidden, rng)
    embeddings = rng.normal(0, 0.01, (config.embedding, _EMBEDDING_BUCKETS)).astype(
        np.float32
    )
    network = WindowNetwork(config, weights, embeddings, ratios.astype(np.float16))
    optimiser = Adam(weights)

    text_ids = segment_ids(encoded.bounds)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    # The network is untrained in the first epoch, so score windows by their log-count ratios alone.
    window_scores = np.append(ratio_features.sum(axis=0), 0)[encoded.windows].max(
        axis=0
    )
    for epoch in range(config.epochs):
        window_scores = (
            network._logits(encoded, ratio_features) if epoch else window_scores
        )
        top_windows = np.lexsort([window_scores, text_ids])[encoded.bounds[1:] - 1]
        for _ in range(config.steps_per_epoch):
            batch = np.concatenate(
                [rng.choice(indices, config.batch // 2) for indices in class_indices]
            )
            gradients = network._learn(
                encoded,
                ratio_features,
                top_windows[batch],
                labels[batch].astype(np.float32),
            )
            optimiser.step(gradients, rate=0.02 * (1 - epoch / config.epochs))
    return network


def _cross_fit(
    texts: pa.Array, labels: np.ndarray, config: Architecture
) -> tuple[_Encoded, np.ndarray, np.ndarray]:
    """Return the encoded examples, their log-ratio features, and the ratios over the full training set.

    Features are computed out of fold to avoid target leakage.
    """
    fold_offsets = np.unique(np.linspace(0, len(labels), _FOLDS + 1).astype(int))
    folds = [
        _Encoded.of(texts[start:stop], config) for start, stop in pairwise(fold_offsets)
    ]
    labels_by_fold = np.split(labels, fold_offsets[1:-1])
    counts = sum(map(_Encoded.counts, folds, labels_by_fold))
    ratio_features = [
        _log_ratio_features(
            _log_count_ratios(counts - fold.counts(fold_labels))[fold.features],
            fold.feature_bounds,
        )
        for fold, fold_labels in zip(folds, labels_by_fold)
    ]
    return _Encoded.joined(folds), np.hstack(ratio_features), _log_count_ratios(counts)


def _log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed log ratio of observed to expected positive counts, floored at 0."""
    negative, positive = counts
    expected = negative * ((positive.sum() + 1) / (negative.sum() + 1))
    return np.maximum(
        np.log((positive + _PSEUDO_COUNT) / (expected + _PSEUDO_COUNT)), 0
    )
