import random

import numpy as np
import pyarrow as pa
import pytest

from candlewake.llm.recurrent import forward, initial_weights
from candlewake.llm.toxicity import score_toxicity, train_toxicity
from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, prose

# Made-up words used as insults in the test data.
INSULTS = ["grumbold", "grumbolder", "snarfwit", "Snarfwit!", "zonkhead"]


def make_labels(spark, rows):
    return create_df(spark, "doc_id long, toxic int", rows)


def example(doc_id):
    words = prose(doc_id, 30 + doc_id % 200).split()
    rng = random.Random(doc_id)
    for _ in range(0 if doc_id % 5 else 2):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def network(spark):
    docs = documents(
        spark, [(doc_id, example(doc_id)) for doc_id in range(400)] + EDGE_CASE_ROWS
    )
    edge_case_labels = [
        (9001, 0),
        (9002, 0),
        (9006, 0),
        (9007, 0),
        (None, 1),
        (9003, None),
        (-1, 1),
    ]
    return train_toxicity(
        docs,
        make_labels(
            spark,
            [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
            + edge_case_labels,
        ),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: values + rng.normal(0, 0.1, values.shape)
        for name, values in initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    output_grads = rng.normal(size=4)
    mask = np.arange(5)[:, None] < np.array([5, 3, 1, 4])
    weight_grads, input_grads = forward(weights, inputs, mask)[1](output_grads)
    for values, grads in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = forward(weights, inputs, mask)[0] @ output_grads
            values[index] += 1e-7
            perturbed = forward(weights, inputs, mask)[0] @ output_grads
            assert (perturbed - baseline) / 1e-7 == pytest.approx(
                grads[index], abs=1e-4
            )


def test_classifies_unseen_texts(spark, network):
    scores = collect_sorted_rows(
        score_toxicity(
            documents(spark, [(n, example(n)) for n in range(1000, 1300)]), network
        )
    )
    assert sum((score >= 0.5) != (doc_id % 5 == 0) for doc_id, score in scores) <= 3


def test_detects_insults_at_any_position_and_with_unseen_spellings(network):
    words = prose(5001, 300).split()
    texts = [
        " ".join([*words[:position], "zonkhead grumbold", *words[position:]])
        for position in range(301)
    ]
    texts += [f"{LONG_TEXT} zonkhead grumbold", "ba zonkheaded snarfwits"]
    assert network.probabilities(pa.array(texts)).min() > 0.5


def test_scores_every_edge_case_row(spark, network):
    docs = documents(spark, EDGE_CASE_ROWS)
    scores = collect_sorted_rows(score_toxicity(docs, network))
    assert [row[:1] for row in scores] == collect_sorted_rows(docs, "doc_id") and all(
        0 <= score < 0.5 for _, score in scores
    )
    assert network.probabilities(pa.array([""])) == pytest.approx(dict(scores)[9001])
    assert score_toxicity(documents(spark, []), network).isEmpty()


@pytest.mark.parametrize("known", [[], [(1, 0)]], ids=["no_labels", "one_class"])
def test_scores_are_zero_when_training_labels_lack_a_class(spark, known):
    docs = documents(spark, [(1, example(1)), (5, example(5))])
    assert collect_sorted_rows(
        score_toxicity(docs, train_toxicity(docs, make_labels(spark, known)))
    ) == [(1, 0.0), (5, 0.0)]
