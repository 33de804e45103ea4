"""An upsert shuffles only the bars it may replace and rewrites only the month partitions that contain them."""

import random

import pytest
from candlewake.jobs.update import CONFLICT_ERROR, prepare_update
from candlewake.sinks.bar_store import BarStore
from tests.builders import (
    bars,
    make_candle_payload,
    day,
    payloads,
    collect_sorted_rows,
    watchlist,
)

STORED_BARS = [
    (symbol, day_number, 1.0) for day_number in range(1, 71) for symbol in "AB"
] + [("B", 5, 2.0)]


@pytest.fixture
def store(spark, tmp_path):
    bars(spark, STORED_BARS).write.parquet(str(tmp_path / "existing"))
    store = BarStore(spark, str(tmp_path / "store"))
    store.adopt(str(tmp_path / "existing"))
    return store


@pytest.fixture
def shuffled(monkeypatch):
    """Record the number of bars shuffled by each `BarStore.arrange` call."""
    row_counts = []
    original_arrange = BarStore.arrange

    def arrange_spy(store, rows, row_count):
        row_counts.append(rows.count())
        return original_arrange(store, rows, row_count)

    monkeypatch.setattr(BarStore, "arrange", arrange_spy)
    return row_counts


def test_concurrent_writers_shuffle_full_store_only_once(spark, store, shuffled):
    payloads_df = payloads(
        spark,
        [("A", make_candle_payload((71, 3.0))), ("B", make_candle_payload((71, 4.0)))],
    )
    pending_update = prepare_update(store, watchlist(spark, "A", "B"), payloads_df)
    prepare_update(store, watchlist(spark, "A"), payloads_df).commit()
    assert collect_sorted_rows(pending_update.commit()) == [
        ("A", True, None, None, CONFLICT_ERROR),
        ("B", False, 0, 71, None),
    ]
    assert collect_sorted_rows(
        prepare_update(store, watchlist(spark, "A"), payloads_df).commit()
    ) == [("A", False, 0, 71, None)]
    assert collect_sorted_rows(store.bars().where("c > 1"), "symbol", "c") == [
        ("A", 3.0),
        ("B", 2.0),
        ("B", 4.0),
    ]
    assert shuffled == [len(STORED_BARS) + 1, 3, 2]


def test_insert_only_upserts_keep_month_folder_count_bounded(spark, store):
    for day_number in range(71, 77):
        snapshot = store.upsert(
            store.snapshot(), bars(spark, [("A", day_number, 3.0)]), order=["seq"]
        )
        assert len(snapshot.folders_of({"202403"})) <= 4
    assert store.read().count() == len(STORED_BARS) + 6


def test_interleaved_upserts_and_appends_match_in_memory_reference(spark, store):
    rng, expected = random.Random(7), list(STORED_BARS)

    def make_random_rows(symbols):
        return [
            (rng.choice(symbols), rng.choice([None, 5, 5.5, 40, 70, 100]), rng.random())
            for _ in range(4)
        ]

    for step, symbols in enumerate(["A", "C", "B", "AC", "B", "ABC"], 1):
        upsert_rows, append_rows = make_random_rows(symbols), make_random_rows("ABC")
        store.upsert(store.snapshot(), bars(spark, upsert_rows), order=["seq"])
        upserted_symbols = {symbol for symbol, _, _ in upsert_rows}
        latest_by_key = {
            row[:2]: row for row in expected + upsert_rows if row[0] in upserted_symbols
        }
        expected = [row for row in expected if row[0] not in upserted_symbols] + list(
            latest_by_key.values()
        )
        assert sorted(
            collect_sorted_rows(store.bars(), "symbol", "ts", "c"), key=repr
        ) == sorted(
            ((symbol, day(day_number), c) for symbol, day_number, c in expected),
            key=repr,
        )
        append_df = bars(spark, append_rows)
        store.append(
            store.snapshot(),
            append_df.withColumn("seq", append_df["seq"] + 1000 * step),
        )
        expected += append_rows
