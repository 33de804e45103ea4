"""A quality classifier that is co-trained on two views (Blum and Mitchell, 1998).

One logistic regression model uses content features and the other uses page metadata. In each round, both score
all unlabelled documents, and each model's most confident predictions become pseudo-labels for the other. Both
are then calibrated on held-out labels, and their log odds are combined.

Features are materialized once and scanned in each round. Only the bounded training sets are collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    struct,
    xxhash64,
)

from candlewake.llm.documents import get_valid_labels, row_key, text_or_empty
from candlewake.llm.quality_views import (
    CONTENT_WIDTH,
    METADATA_WIDTH,
    build_feature_views,
)
from candlewake.llm.words import to_byte_buffer, iter_chunks
from candlewake.operators.joins import skew_join
from candlewake.session import Scratch, materialize

_VIEW_WIDTHS = {"content": CONTENT_WIDTH, "metadata": METADATA_WIDTH}
_OTHER_VIEW = {"content": "metadata", "metadata": "content"}
_CALIBRATION_EVERY = 5
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. At most `max_labelled` labelled rows are used, sampled by hash.

    Per round, each view pseudo-labels up to `exchanged` documents per class, with probability at least `confidence`.
    """

    max_labelled: int = 10_000
    rounds: int = 3
    exchanged: int = 250
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    """Calibrated weights for each view (bias last) and the prior log odds of a high-quality document."""

    weights: dict[str, np.ndarray]
    prior: float
    pseudo_labels: dict[str, int]

    def scores(self, views: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        logits = {
            name: _design_matrix(views[name]) @ self.weights[name]
            for name in _VIEW_WIDTHS
        }
        view_scores = {
            f"{name}_score": _sigmoid(logit) for name, logit in logits.items()
        }
        return view_scores | {"score": _sigmoid(sum(logits.values()) - self.prior)}


def classify_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Train on `labels` (`doc_id, quality` of 0 or 1) and score every row of `docs`.

    `docs` also needs `lang`, `source` and `n_chars`. Returns `doc_id`, the probability of high quality per
    view (`content_score`, `metadata_score`) and combined (`score`), and `kept` (a score of at least 0.5).

    Null text or metadata is treated as empty or 0, and long texts are not truncated. Null or conflicting
    labels are ignored; with no labels, every score is 0.5. Duplicate rows and rows with a null id are each
    scored. Other columns are ignored, and empty input returns no rows.
    """
    views = materialize(extract_features(docs))
    model = cotrain(views, labels, config)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **model.scores(_unpack_views(batch))}
            )

    scored = views.mapInArrow(
        score_batches,
        "doc_id long, content_score double, metadata_score double, score double",
    )
    return scored.withColumn("kept", col("score") >= 0.5)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return the rows that `classify_quality` keeps, with all columns unchanged. No text is shuffled."""
    with Scratch(docs.sparkSession) as scratch:
        model = cotrain(scratch.table(extract_features(docs)), labels, config)

    @arrow_udf("double")
    def score(pages: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.RecordBatch.from_struct_array(pages)])
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        model.scores(build_feature_views(chunk))["score"]
                        for chunk in chunks
                    ),
                ]
            )
        )

    return docs.where(score(struct(*_page_columns())) >= 0.5)


def extract_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, a tie-breaking row hash (`lot`) and both feature views for each row."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            packed = {
                name: [row.tobytes() for row in view]
                for name, view in build_feature_views(chunk).items()
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "lot": chunk["lot"], **packed}
            )

    row_hash = xxhash64(row_key("lang", "source", "n_chars")).alias("lot")
    pages = docs.select(col("doc_id").cast("long"), row_hash, *_page_columns())
    return pages.mapInArrow(
        featurize_batches, "doc_id long, lot long, content binary, metadata binary"
    )


def cotrain(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Fit the model to the output of `extract_features`, which should be materialized."""
    with Scratch(views.sparkSession) as scratch:
        joined = skew_join(
            views,
            scratch.join_side(get_valid_labels(labels, "quality")),
            ["doc_id"],
            "left",
        )
        labelled = (
            joined.where("label IS NOT NULL")
            .select("lot", "label")
            .distinct()
            .orderBy("lot")
        )
        sample = _collect_views(views, labelled.limit(config.max_labelled))
        unlabelled = scratch.table(
            joined.where("label IS NULL").select("lot", *_VIEW_WIDTHS)
        )

        features = _unpack_views(sample)
        y = sample["label"].to_numpy()
        held_out = np.arange(len(y)) % _CALIBRATION_EVERY == _CALIBRATION_EVERY - 1
        train_sets = {
            name: (features[name][~held_out], y[~held_out]) for name in _VIEW_WIDTHS
        }
        weights, used_hashes = {
            name: _fit(*train_set) for name, train_set in train_sets.items()
        }, np.empty(0, np.int64)
        for _ in range(config.rounds):
            pseudo_labelled = _collect_views(
                unlabelled,
                _select_pseudo_labels(unlabelled, weights, used_hashes, config),
            )
            if not len(pseudo_labelled):
                break
            used_hashes = np.append(used_hashes, pseudo_labelled["lot"])
            for teacher, student in _OTHER_VIEW.items():
                new_rows = pseudo_labelled.filter(
                    np.asarray(pseudo_labelled["teacher"]) == teacher
                )
                x_train, y_train = train_sets[student]
                train_sets[student] = np.vstack(
                    [x_train, _unpack_views(new_rows)[student]]
                ), np.append(y_train, new_rows["label"])
                weights[student] = _fit(*train_sets[student], start=weights[student])

    return QualityModel(
        {
            name: _calibrate_weights(
                weights[name], features[name][held_out], y[held_out]
            )
            for name in _VIEW_WIDTHS
        },
        prior=float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))),
        pseudo_labels={
            name: len(train_sets[name][1]) - int((~held_out).sum())
            for name in _VIEW_WIDTHS
        },
    )


def _page_columns() -> list[Column]:
    string_columns = [
        coalesce(name, lit("")).alias(name) for name in ("lang", "source")
    ]
    return [
        text_or_empty().alias("text"),
        *string_columns,
        coalesce("n_chars", lit(0)).cast("long").alias("n_chars"),
    ]


def _select_pseudo_labels(
    unlabelled: DataFrame,
    weights: dict[str, np.ndarray],
    used_hashes: np.ndarray,
    config: CoTrainingConfig,
) -> DataFrame:
    """Return `lot, teacher, label` for each view's most confident predictions, excluding `used_hashes`."""

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, first_indices = np.unique(batch["lot"], return_index=True)
            is_unused = ~np.isin(hashes, used_hashes)
            for teacher, view in _unpack_views(batch).items():
                logits = (_design_matrix(view) @ weights[teacher])[first_indices].round(
                    6
                )
                for label, margin in ((0, -logits), (1, logits)):
                    confident = np.flatnonzero(
                        is_unused & (_sigmoid(margin) >= config.confidence)
                    )
                    top_k = confident[
                        np.argsort(-margin[confident], kind="stable")[
                            : config.exchanged
                        ]
                    ]
                    columns = [
                        hashes[top_k],
                        pa.repeat(teacher, len(top_k)),
                        pa.repeat(label, len(top_k)),
                        margin[top_k],
                    ]
                    yield pa.record_batch(
                        columns, names=["lot", "teacher", "label", "margin"]
                    )

    candidates = unlabelled.mapInArrow(
        select_candidates, "lot long, teacher string, label long, margin double"
    ).distinct()
    rank = row_number().over(
        Window.partitionBy("teacher", "label").orderBy(desc("margin"), "lot")
    )
    return (
        candidates.withColumn("place", rank)
        .where(col("place") <= config.exchanged)
        .drop("margin", "place")
    )


def _collect_views(views: DataFrame, selected: DataFrame) -> pa.RecordBatch:
    """Collect a bounded set of selected rows with their feature views, in deterministic order."""
    matched = (
        views.select("lot", *_VIEW_WIDTHS).join(broadcast(selected), "lot").distinct()
    )
    table = matched.toArrow().sort_by(
        [(name, "ascending") for name in selected.columns]
    )
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )


def _unpack_views(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {
        name: to_byte_buffer(batch[name])[0].reshape(-1, width)
        for name, width in _VIEW_WIDTHS.items()
    }


def _design_matrix(view: np.ndarray) -> np.ndarray:
    return np.column_stack([view / 255, np.ones(len(view))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit(
    view: np.ndarray, labels: np.ndarray, start: np.ndarray | None = None
) -> np.ndarray:
    design = _design_matrix(view)
    zero_weights = np.zeros(design.shape[1])
    return _fit_logistic_regression(
        design,
        labels,
        _L2_PENALTY,
        zero_weights,
        zero_weights if start is None else start,
    )


def _calibrate_weights(
    weights: np.ndarray, view: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Apply Platt scaling to the weights. With few labels, regularization keeps them nearly unchanged."""
    design = np.column_stack([_design_matrix(view) @ weights, np.ones(len(view))])
    identity = np.array([1.0, 0.0])
    slope, intercept = _fit_logistic_regression(design, labels, 1.0, identity, identity)
    return np.append(slope * weights[:-1], slope * weights[-1] + intercept)


def _fit_logistic_regression(
    design: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
    prior_mean: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression with an L2 penalty centred on `prior_mean`, using damped Newton steps from `weights`."""

    def loss(w: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (design @ w)).sum()
            + l2_penalty / 2 * np.square(w - prior_mean).sum()
        )

    for _ in range(50):
        probs = _sigmoid(design @ weights)
        gradient = design.T @ (probs - labels) + l2_penalty * (weights - prior_mean)
        scaled = design * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + l2_penalty * np.eye(len(weights)), gradient
        )
        if gradient @ step < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights
