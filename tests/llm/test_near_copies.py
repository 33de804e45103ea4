import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from candlewake.llm.bag_minhash import Bags, compute_signatures
from candlewake.llm.near_copies import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    split_words,
)


def count_shingles(text, shingle_size=5):
    words = split_words(text)
    return Counter(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    )


def jaccard_similarity(left, right):
    overlap = sum(min(count, right[shingle]) for shingle, count in left.items())
    return overlap / (left.total() + right.total() - overlap)


def reference_clusters(rows):
    bags = [count_shingles(text) for _, text, *_ in rows]
    clusters = [{index} for index in range(len(rows))]
    sizes = [bag.total() for bag in bags]
    for i, j in combinations(range(len(rows)), 2):
        if (
            0.5 < sizes[i] / sizes[j] < 2
            and jaccard_similarity(bags[i], bags[j]) >= 0.8
        ):
            for index in (merged := clusters[i] | clusters[j]):
                clusters[index] = merged
    for (doc_id, *_), members in zip(rows, clusters):
        yield doc_id, min(
            {rows[index][0] for index in members} - {None}, default=None
        ), len(members)


def mutate_text(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "counts",
    [
        ([1, 1, 1, 0], [1, 1, 0, 1]),
        ([3, 0], [7, 0]),
        ([100, 5, 1], [77, 21, 2]),
        ([5], [6]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(counts):
    texts = [
        " ".join(
            f"w{word_id}" for word_id, count in enumerate(bag) for _ in range(count)
        )
        for bag in counts
    ]
    left, right = compute_signatures(Bags.of(pa.array(texts), 1), 1024)
    assert (left == right).mean() == pytest.approx(
        jaccard_similarity(*(count_shingles(text, 1) for text in texts)), abs=0.05
    )


def test_signatures_are_independent_of_batching():
    texts = ["", "two words", prose(1, 50), "a " * 40, "three more words"]
    batch_signatures = compute_signatures(Bags.of(pa.array(texts), 5), 32)
    assert batch_signatures.tolist() == [
        compute_signatures(Bags.of(pa.array([text]), 5), 32)[0].tolist()
        for text in texts
    ]


def test_clusters_spanning_many_blocks_match_all_pairs_reference(
    spark, without_broadcasts
):
    original = prose(1, 200)
    shared_prefix = prose(2, 100)
    edit_chain = [prose(3, 200)]
    for step in range(25):
        edit_chain.append(mutate_text(edit_chain[-1], step, 3))
    variants = [mutate_text(original, seed, 1 + seed % 8) for seed in range(70)]
    derived_variants = [
        mutate_text(text, 1000 + seed, 2) for seed, text in enumerate(variants[6::8])
    ]
    prefixed_texts = [f"{shared_prefix} {prose(100 + seed, 30)}" for seed in range(30)]
    rows = list(
        enumerate(
            [
                *variants,
                *[original] * 20,
                *derived_variants,
                *edit_chain,
                *prefixed_texts,
                mutate_text(prefixed_texts[0], 1, 1),
            ]
        )
    )
    clusters_df = find_near_duplicates(
        documents(spark, rows), NearDuplicateConfig(block_texts=8)
    )
    assert collect_sorted_rows(
        clusters_df, "doc_id", "class_id", "class_size"
    ) == sort_rows(reference_clusters(rows))


def test_dedup_handles_edge_cases_repeated_shingles_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(104)]
    boundary_rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:])),
    ]
    repeated_shingle_rows = [
        (4, "a b c d e " * 10),
        (5, "a b c d e " * 30),
        (6, "one\n"),
    ]
    rows = [
        *boundary_rows,
        *repeated_shingle_rows,
        (7, LONG_TEXT[50_000:]),
        (8, LONG_TEXT[:500_000]),
        *EDGE_CASE_ROWS,
    ]
    expected = sort_rows(reference_clusters(rows))
    assert {(2, 1, 2), (3, 3, 1), (5, 5, 1), (9005, 7, 2), (8, 8, 1)} <= set(expected)

    docs = documents(spark, rows)
    assert (
        collect_sorted_rows(
            find_near_duplicates(docs), "doc_id", "class_id", "class_size"
        )
        == expected
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        None,
        -(2**62),
        1,
        3,
        4,
        5,
        7,
        8,
        9001,
        9004,
        9006,
        9007,
        9007,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
