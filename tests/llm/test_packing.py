import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from candlewake.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    improve_packing,
    pack,
)
from candlewake.llm.queries import TOKENIZER_FILE
from candlewake.llm.tokens import tokenize
from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, prose


def tokenizer_file(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, name):
    edge_case_texts = [
        "It's 42, isn't it?!",
        "ΟΔΟΣ e ́ é",
        "x<|endoftext|>y",
        "   ",
        "a " * 2047,
        "a " * 2048,
    ]
    rng = random.Random(1)
    latin_chars = [chr(code) for code in range(0x21, 0x250)]
    edge_case_texts.append(
        " ".join(
            "".join(rng.choices(latin_chars, k=3)) + rng.choice(["", ".", ",", "?!"])
            for _ in range(5000)
        )
    )
    rows = [*enumerate(edge_case_texts), *EDGE_CASE_ROWS]
    expected = []
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, chunk in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            expected.append(
                (doc_id, chunk_index, 2048 * chunk_index, len(chunk), chunk.tobytes())
            )
    assert collect_sorted_rows(
        tokenize(documents(spark, rows), tokenizer_file(name))
    ) == sort_rows(expected)


def test_sequences_contain_each_chunk_once_and_are_nearly_full(spark):
    rows = (
        [(doc_id, prose(doc_id, doc_id % 90)) for doc_id in range(600)]
        + EDGE_CASE_ROWS[:4]
        + EDGE_CASE_ROWS[5:]
    )
    chunks_df = tokenize(documents(spark, rows), tokenizer_file(), max_length=128)
    packed_df = pack(
        chunks_df.withColumnsRenamed({"piece": "row", "start": "offset"}),
        capacity=128,
        shard_pieces=250,
    )
    sequences = collect_sorted_rows(
        assemble_sequences(packed_df), "ids", "doc_ids", "offsets"
    )

    unpacked = [
        (doc_id, token_bytes[4 * start : 4 * end])
        for token_bytes, doc_ids, offsets in sequences
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 128])
    ]
    assert sort_rows(unpacked) == collect_sorted_rows(chunks_df, "doc_id", "ids")
    assert max(len(token_bytes) for token_bytes, _, _ in sequences) == 4 * 128
    assert len(sequences) < 1.02 * sum(
        len(token_bytes) for token_bytes, _, _ in sequences
    ) / (4 * 128)


@pytest.mark.parametrize(("length", "sequences"), [(1, 20), (6, 200)])
def test_underfull_bins_are_merged_across_shards_when_they_fit(
    spark, length, sequences
):
    chunks_df = create_df(
        spark, "doc_id long, length long", [(doc_id, length) for doc_id in range(200)]
    )
    placements = collect_sorted_rows(
        pack(chunks_df, capacity=10, shard_pieces=25), "doc_id", "sequence_id", "offset"
    )
    chunk_counts = Counter(sequence_id for _, sequence_id, _ in placements)
    assert [row[0] for row in placements] == [*range(200)] and len(
        chunk_counts
    ) == sequences
    assert {row[1:] for row in placements} == {
        (sequence_id, length * i)
        for sequence_id in chunk_counts
        for i in range(10 // length)
    }


def test_local_search_uses_fewer_bins_than_best_fit():
    bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert bins == [[4, 4], [3, 3, 3], [3]]
    assert [sorted(items) for items in improve_packing(bins, 10)] == [[3, 3, 4]] * 2


def test_local_search_recovers_most_capacity_wasted_by_best_fit():
    rng = random.Random(1)
    lengths = [rng.randint(300, 900) for _ in range(3000)]
    initial_bins = best_fit_decreasing(lengths, 2048)
    lower_bound = sum(lengths) / 2048
    excess_bins = len(initial_bins) - lower_bound
    assert (
        excess_bins > 20
        and len(improve_packing(initial_bins, 2048)) - lower_bound < excess_bins / 3
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_chunks_and_never_decreases_squared_fill(lengths):
    initial_bins = best_fit_decreasing(lengths, 30)
    initial_squared_fill = sum(sum(items) ** 2 for items in initial_bins)
    bins = improve_packing(initial_bins, 30)
    assert Counter(length for items in bins for length in items) == Counter(lengths)
    assert (
        all(0 < sum(items) <= 30 for items in bins)
        and sum(sum(items) ** 2 for items in bins) >= initial_squared_fill
    )


@pytest.mark.parametrize("length", [None, 11])
def test_pack_raises_on_null_or_oversized_length(spark, length):
    with pytest.raises(PythonException, match="from 1 to 10"):
        pack(create_df(spark, "length long", [(1,), (length,)]), capacity=10).collect()


def test_empty_input_returns_no_rows(spark):
    assert assemble_sequences(
        pack(tokenize(documents(spark, []), tokenizer_file()))
    ).isEmpty()
