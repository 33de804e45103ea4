"""Quality rules that score whether a text is closer to the trusted documents or to the raw corpus.

Word unigrams and bigrams are hashed into buckets, which gives one multinomial for the trusted documents and
one for the whole corpus (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
A text's score is its log-likelihood ratio between the two, divided by its number of n-grams.

Exact duplicates are counted once, so they do not affect scores. Any other large volume of untrusted text
inflates the scores of the remaining texts, so the threshold rises with the scores of the trusted texts.

N-gram counts are pre-aggregated, so each task shuffles at most one row per bucket regardless of input size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, isnotnull, lit, when

from candlewake.llm.documents import WHITE_SPACE, row_key, text_or_empty
from candlewake.llm.exact_copies import find_exact_duplicates
from candlewake.llm.words import (
    Words,
    hash_to_bucket,
    iter_chunks,
    segment_ids,
    segment_sum,
)
from candlewake.operators.joins import skew_join
from candlewake.session import Scratch

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 8
# Scores are binned into a histogram, so the quantile needs no sampling and does not depend on partitioning.
_STEPS_PER_NAT = 1000
_METRICS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_ratio double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and model settings for quality filtering.

    `min_log_ratio` is in nats per n-gram, relative to the `trusted_quantile` of the trusted texts' scores. It is
    negative because the target distribution is fitted on the trusted texts, so they score above other clean texts.
    The quantile is clamped to at least 0, so that a few mislabelled texts cannot let low-quality text pass.

    `smoothing` is added to every bucket of both multinomials, at the scale of the raw counts. Without it, a
    text would be penalized for its own rare n-grams.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.12
    buckets: int = 1 << 16
    smoothing: float = 32
    trusted_quantile: float = 0.005


def evaluate_quality(
    docs: DataFrame, trusted_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and flags for each row of `docs`. `trusted_df` lists each known-good `doc_id`.

    Returns `doc_id` and
    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters among `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by an 8-gram that occurs more than once in the text;
    - `base_failed`: too few words, or too many repeated words;
    - `kept`: not `base_failed`, and `log_ratio` meets the threshold.

    A null or empty text has 0 for all metrics and fails. Texts are never truncated. Duplicate rows and rows
    with a null id are each evaluated, and the threshold is inclusive. A text is trusted if any of its duplicates
    is. Without trusted documents all log ratios are 0. Other columns are ignored, and empty input returns
    no rows.
    """
    with Scratch(docs.sparkSession) as scratch:
        texts_df = _deduplicate_texts(docs, trusted_df, scratch)
        log_ratios = docs.sparkSession.sparkContext.broadcast(
            _log_ratios(texts_df, rules)
        )
        baseline = _trusted_score_quantile(
            _compute_quality_metrics(texts_df.where("trusted"), log_ratios, rules),
            rules.trusted_quantile,
        )

    metrics_df = _compute_quality_metrics(docs, log_ratios, rules)
    passes_rules = ~col("base_failed") & (
        col("log_ratio") >= baseline + rules.min_log_ratio
    )
    return metrics_df.select(
        *metrics_df.drop("log_ratio").columns, passes_rules.alias("kept"), "log_ratio"
    )


def _deduplicate_texts(
    docs: DataFrame, trusted_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return `doc_id, text, trusted`, deduplicated by whitespace-normalized text. Only duplicates are grouped."""
    trusted_ids_df = scratch.join_side(
        trusted_df.select("doc_id").dropna().distinct().withColumn("listed", lit(True))
    )
    joined_df = skew_join(
        find_exact_duplicates(docs), trusted_ids_df, ["doc_id"], "left"
    )
    flags_df = joined_df.select(
        "key", "listed", when(col("group_size") > 1, col("digest")).alias("copy_of")
    )
    lookup_df = scratch.join_side(
        flags_df.where("listed OR copy_of IS NOT NULL").distinct()
    )

    keyed_df = docs.select(
        "doc_id", row_key().alias("key"), text_or_empty().alias("text")
    )
    flagged_df = skew_join(keyed_df, lookup_df, ["key"], "left").withColumn(
        "trusted", isnotnull("listed")
    )
    columns = ["doc_id", "text", "trusted"]
    deduplicated_df = (
        flagged_df.where("copy_of IS NOT NULL")
        .groupBy("copy_of")
        .agg(*(F.max(name).alias(name) for name in columns))
    )
    return (
        flagged_df.where("copy_of IS NULL")
        .select(columns)
        .unionByName(scratch.table(deduplicated_df.select(columns)))
    )


def _trusted_score_quantile(metrics_df: DataFrame, quantile: float) -> float:
    """Return the score quantile of texts passing the base rules, rounded down to a bin edge and at least 0."""
    score_bin = floor(greatest("log_ratio", lit(0.0)) * _STEPS_PER_NAT).alias("step")
    histogram = sorted(
        metrics_df.where("NOT base_failed").groupBy(score_bin).count().collect()
    )
    if not histogram:
        return 0.0
    bins, counts = zip(*histogram)
    return (
        bins[np.searchsorted(np.cumsum(counts), quantile * sum(counts))]
        / _STEPS_PER_NAT
    )


def _compute_quality_metrics(
    docs: DataFrame, log_ratios: Broadcast, rules: QualityRules
) -> DataFrame:
    def compute_partition_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **_compute_batch_metrics(chunk["text"], log_ratios.value),
                }
            )

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    return texts_df.mapInArrow(compute_partition_metrics, _METRICS_SCHEMA).withColumn(
        "base_failed", base_failed
    )


def _log_ratios(texts_df: DataFrame, rules: QualityRules) -> np.ndarray:
    """Return the log ratio of each bucket's probability in trusted text to its probability in the corpus."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, rules.buckets), np.int64)
        for chunk in iter_chunks(batches):
            hashes, doc_indices = Words.of(chunk["text"]).grams(1, 2)
            buckets = hash_to_bucket(hashes, rules.buckets)
            raw_counts += np.bincount(buckets, minlength=rules.buckets)
            target_counts += np.bincount(
                buckets[np.asarray(chunk["trusted"])[doc_indices]],
                minlength=rules.buckets,
            )
        seen_buckets = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": seen_buckets,
                "raw": raw_counts[seen_buckets],
                "target": target_counts[seen_buckets],
            }
        )

    counts_df = texts_df.select("text", "trusted").mapInArrow(
        count_ngrams, "bucket long, raw long, target long"
    )
    totals = counts_df.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toArrow()

    seen_buckets, raw_counts, target_counts = (
        column.to_numpy() for column in totals.columns
    )
    log_ratios = np.zeros(rules.buckets)
    if target_counts.any():
        log_ratios[seen_buckets] = np.log(
            (target_counts * (raw_counts.sum() / target_counts.sum()) + rules.smoothing)
            / (raw_counts + rules.smoothing)
        )
    return log_ratios


def _compute_batch_metrics(
    texts: pa.Array, log_ratios: np.ndarray
) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    hashes, doc_indices = words.grams(1, 2)
    log_ratio_sums = np.bincount(
        doc_indices, log_ratios[hash_to_bucket(hashes, len(log_ratios))], len(texts)
    )

    def sum_over_words(vocab_values: pa.Array) -> np.ndarray:
        return segment_sum(vocab_values.to_numpy()[words.codes], words.bounds)

    return {
        "n_words": words.counts,
        "word_chars": sum_over_words(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_over_words(
            pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)
        ),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in texts.to_pylist()], np.int64
        ),
        "n_repeat_words": _count_repeated_words(words),
        "log_ratio": log_ratio_sums
        / np.maximum(np.bincount(doc_indices, minlength=len(texts)), 1),
    }


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Return the exact number of words covered by repeated 8-grams in each text.

    Prefix doubling assigns ids to n-grams of 1, 2, 4 and 8 words. An n-gram can repeat only if both halves do.
    """
    doc_indices = segment_ids(words.bounds)
    n_words = len(words.codes)
    starts, ngram_ids = _find_repeated_values(
        np.arange(n_words), doc_indices * n_words + words.codes
    )
    for half in 2 ** np.arange(_REPEAT_WINDOW.bit_length() - 1):
        id_by_position = np.full(n_words + half, -1)
        id_by_position[starts] = ngram_ids
        starts = starts[id_by_position[starts + half] >= 0]
        starts = starts[doc_indices[starts] == doc_indices[starts + half]]
        starts, ngram_ids = _find_repeated_values(
            starts, id_by_position[starts] * n_words + id_by_position[starts + half]
        )
    covered = np.zeros(n_words, bool)
    for offset in range(_REPEAT_WINDOW):
        covered[starts + offset] = True
    return segment_sum(covered, words.bounds)


def _find_repeated_values(
    positions: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and dictionary codes of values that occur more than once."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    is_repeated = np.bincount(codes)[codes] > 1
    return positions[is_repeated], codes[is_repeated]
