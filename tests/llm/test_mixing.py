from collections import Counter, defaultdict
from math import comb

import pytest
from pyspark.sql.functions import col, lit

from candlewake.llm.mixing import round_robin_weights, apply_mix, plan_mix
from candlewake.llm.splitting_tree import hypergeometric, split_quotas
from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, split_words

WEIGHTS = round_robin_weights([5, 2, 1])


def test_samples_follow_hypergeometric_distribution(spark):
    samples_df = spark.range(20_000).select(
        hypergeometric(lit(7), lit(20), lit(15), col("id")).alias("drawn")
    )
    expected = {
        count: 20_000 * comb(7, count) * comb(13, 15 - count) / comb(20, 15)
        for count in range(2, 8)
    }
    observed = dict(collect_sorted_rows(samples_df.groupBy("drawn").count()))
    assert observed.keys() == expected.keys()
    assert (
        sum(
            (observed[count] - expected_freq) ** 2 / expected_freq
            for count, expected_freq in expected.items()
        )
        < 20
    )


def test_split_quotas_assigns_each_slot_once_and_balances_shards(spark):
    quotas = {1: 50_000, 2: 777, 3: 1, 4: 0}
    allocations = collect_sorted_rows(
        split_quotas(
            create_df(spark, "source_id int, blocks long", quotas.items()), shards=37
        )
    )
    slots_by_source = defaultdict(list)
    shard_sizes = Counter()
    for shard, source, first_slot, blocks in allocations:
        slots_by_source[source] += range(first_slot, first_slot + blocks)
        shard_sizes[shard] += blocks
    assert all(
        slots_by_source[source] == list(range(quota))
        for source, quota in quotas.items()
    )
    assert (
        len(shard_sizes) == 37
        and max(shard_sizes.values()) - min(shard_sizes.values()) == 1
    )
    second_source_blocks = [
        blocks for _, source, _, blocks in allocations if source == 2
    ]
    assert 8 < sum((blocks - 21) ** 2 for blocks in second_source_blocks) / 36 < 40


def test_mix_redistributes_excess_meets_targets_and_is_deterministic(
    spark, without_broadcasts
):
    # Source weights are 5, 2, 1 and 5, in order. "a" exceeds its cap only after the excess from "B" is redistributed.
    doc_counts = {"B": 10, "a": 70, "é": 620, None: 300}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = documents(
        spark,
        [
            (doc_id, prose(doc_id, 5 + 10 * (doc_id % 2)), source)
            for doc_id, source in enumerate(sources)
        ],
    )
    mix = plan_mix(docs, WEIGHTS, shard_words=1000)
    usage = collect_sorted_rows(mix.usage())

    for source, target in {
        "B": 300,
        "a": 2100,
        "é": 7600 / 6,
        None: 7600 * 5 / 6,
    }.items():
        source_rows = [row for row in usage if sources[row[0]] == source]
        assert [row[2:4] for row in source_rows] == [
            (10 * doc_counts[source], pytest.approx(target))
        ] * doc_counts[source]
        assert abs(sum(row[4] for row in source_rows) - target) <= 5
        repeat_counts = {
            sampled_words / word_count
            for _, word_count, _, _, sampled_words in source_rows
        }
        assert (
            repeat_counts <= {0, 1, 2, 3}
            and max(repeat_counts) - min(repeat_counts) <= 1
        )
    assert mix.draws.select("shard").distinct().count() == 10
    rerun_mix = plan_mix(docs.repartition(5), WEIGHTS, shard_words=1000)
    assert collect_sorted_rows(
        rerun_mix.draws, "key.doc_id", "shard", "order"
    ) == collect_sorted_rows(mix.draws, "key.doc_id", "shard", "order")


def test_apply_mix_matches_plan_for_edge_case_rows(spark):
    duplicates = [(1, prose(1, 9), "books")] * 3
    docs = documents(spark, [*EDGE_CASE_ROWS, *duplicates, (2, "", "silent")])
    mix = plan_mix(docs, WEIGHTS)
    usage = collect_sorted_rows(mix.usage())
    assert [row[:2] for row in usage] == [
        (row[0], len(split_words(row[1]))) for row in collect_sorted_rows(docs)
    ]

    mixed_rows = collect_sorted_rows(apply_mix(docs, mix), "document.*")
    actual_words = Counter()
    planned_words = Counter()
    for doc_id, text, *_ in mixed_rows:
        actual_words[doc_id] += len(split_words(text))
    for doc_id, *_, sampled_words in usage:
        planned_words[doc_id] += sampled_words
    assert (
        set(mixed_rows) <= set(collect_sorted_rows(docs))
        and actual_words == planned_words
        and actual_words[1] == 3 * 3 * 9
    )


@pytest.mark.parametrize(
    "entries", [[], [(1, None, None)]], ids=["no_rows", "no_words"]
)
def test_empty_corpus_produces_no_samples(spark, entries):
    mix = plan_mix(documents(spark, entries), WEIGHTS)
    assert (
        collect_sorted_rows(mix.usage()) == [(1, 0, 0, 0.0, 0)] * len(entries)
        and mix.draws.isEmpty()
    )
