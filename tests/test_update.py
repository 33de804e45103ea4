import json

import pytest

from candlewake import schemas
from candlewake.analytics.store_health import audit_store
from candlewake.jobs.backfill import backfill_store
from candlewake.jobs.backlog import UpdateBacklog
from candlewake.jobs.maintenance import compact_store
from candlewake.jobs.update import (
    CONFLICT_ERROR,
    prepare_update,
    run_update,
    update_from_ticks,
)
from candlewake.sinks.bar_store import BarStore
from candlewake.sources.history import HistoryRange
from tests.builders import (
    bars,
    make_candle_payload,
    day,
    create_df,
    payloads,
    collect_sorted_rows,
    ticks,
    watchlist,
)


def closes(store):
    return [
        (symbol, ts and ts.day, c)
        for symbol, ts, c in collect_sorted_rows(store.bars(), "symbol", "ts", "c")
    ]


@pytest.fixture
def new_store(spark, tmp_path):
    return lambda entries, name="store": BarStore.create(
        spark, str(tmp_path / name), bars(spark, entries)
    )


def test_update_upserts_bars_writes_report_and_is_idempotent(
    spark, tmp_path, new_store
):
    store = new_store(
        [
            *[
                ("OVERLAP", 1, 10.0),
                ("OVERLAP", 2, 11.0),
                ("QUIET", 1, 20.0),
                ("QUIET", 1, 21.0),
            ],
            *[
                ("REPEATS", 1, 1.0),
                ("REPEATS", 1, 2.0),
                ("REPEATS", None, 7.0),
                ("REPEATS", None, 8.0),
            ],
            *[("BROKEN", 1, 30.0), ("UNTRACKED", 1, 40.0)],
        ]
    )
    payloads_df = payloads(
        spark,
        [
            ("OVERLAP", make_candle_payload((3, 99.0))),
            (
                "OVERLAP",
                make_candle_payload((2, 12.0), (3, 13.0), (3, 14.0), (4, None)),
            ),
            ("QUIET", '{"s": "no_data"}'),
            ("NEW", make_candle_payload((1, 5.0))),
            ("REPEATS", make_candle_payload((2, 4.0))),
            ("BROKEN", make_candle_payload((2, 31.0))),
            ("BROKEN", "{"),
            ("UNTRACKED", make_candle_payload((2, 41.0))),
        ],
    )
    watchlist_df = watchlist(
        spark, "OVERLAP", "QUIET", "NEW", "NEW", "REPEATS", "BROKEN", "NOTHING"
    )
    report_df = run_update(
        spark,
        str(tmp_path / "store"),
        watchlist_df,
        payloads_df,
        str(tmp_path / "first"),
    )
    assert collect_sorted_rows(report_df) == [
        ("BROKEN", True, None, None, "payload 7: not_json"),
        ("NEW", False, 1, 1, None),
        ("NOTHING", False, 0, 0, None),
        ("OVERLAP", False, 1, 3, None),
        ("QUIET", False, 0, 2, None),
        ("REPEATS", False, -1, 3, None),
    ]
    assert json.loads((tmp_path / "first/run.json").read_text()) == {
        "ok": True,
        "symbols": 6,
        "failed": 1,
    }
    expected_closes = [
        *[
            ("BROKEN", 1, 30.0),
            ("NEW", 1, 5.0),
            ("OVERLAP", 1, 10.0),
            ("OVERLAP", 2, 12.0),
            ("OVERLAP", 3, 14.0),
        ],
        *[
            ("QUIET", 1, 20.0),
            ("QUIET", 1, 21.0),
            ("REPEATS", None, 8.0),
            ("REPEATS", 1, 2.0),
            ("REPEATS", 2, 4.0),
        ],
        ("UNTRACKED", 1, 40.0),
    ]
    assert closes(store) == expected_closes

    rerun_report_df = run_update(
        spark,
        str(tmp_path / "store"),
        watchlist_df,
        payloads_df,
        str(tmp_path / "second"),
    )
    assert rerun_report_df.where("added <> 0").isEmpty()
    assert closes(store) == expected_closes


def test_update_requires_store_location(spark, tmp_path):
    with pytest.raises(ValueError, match="store location"):
        run_update(spark, "", watchlist(spark, "A"), payloads(spark, []), str(tmp_path))


def test_concurrent_update_conflicts_only_on_modified_symbols(spark, new_store):
    store = new_store([("A", 1, 1.0), ("B", 1, 1.0)])
    watchlist_df = watchlist(spark, "A", "B")
    pending_update = prepare_update(
        store,
        watchlist_df,
        payloads(
            spark,
            [
                ("A", make_candle_payload((2, 2.0))),
                ("B", make_candle_payload((2, 2.0))),
            ],
        ),
    )
    prepare_update(
        store, watchlist_df, payloads(spark, [("A", make_candle_payload((3, 3.0)))])
    ).commit()
    assert collect_sorted_rows(pending_update.commit()) == [
        ("A", True, None, None, CONFLICT_ERROR),
        ("B", False, 1, 2, None),
    ]
    assert closes(store) == [("A", 1, 1.0), ("A", 3, 3.0), ("B", 1, 1.0), ("B", 2, 2.0)]


def test_unrelated_commits_and_compaction_do_not_cause_conflicts(spark, new_store):
    store = new_store([("A", 1, 1.0), ("B", 1, 1.0), ("C", 1, 1.0)])
    watchlist_df = watchlist(spark, "A", "B", "C")
    pending_update = prepare_update(
        store,
        watchlist_df,
        payloads(spark, [(symbol, make_candle_payload((2, 2.0))) for symbol in "BC"]),
    )
    for day_number in range(2, 11):
        store.append(store.snapshot(), bars(spark, [("A", day_number, 1.0)]))
    prepare_update(
        store, watchlist_df, payloads(spark, [("C", make_candle_payload((1, 7.0)))])
    ).commit()
    compact_store(store)
    assert collect_sorted_rows(pending_update.commit(), "symbol", "kept", "error") == [
        ("A", 10, None),
        ("B", 2, None),
        ("C", None, CONFLICT_ERROR),
    ]


def test_daily_updates_preserve_older_partitions_and_leave_no_stale_rows(
    spark, new_store
):
    store = new_store(
        [(symbol, day_number, 1.0) for day_number in range(1, 71) for symbol in "AB"]
        + [("B", 1, 2.0)]
    )
    older_files = set(store.read(partitions={"202401", "202402"}).inputFiles())
    for day_number in range(71, 74):
        prepare_update(
            store,
            watchlist(spark, "A"),
            payloads(
                spark, [("A", make_candle_payload((day_number, 2.0)))], day_number
            ),
        ).commit()
    files = store.read().inputFiles()
    assert older_files and older_files < set(files)
    assert spark.read.parquet(*files).count() == store.read().count() == 141 + 3


def test_in_order_bars_are_not_flagged_late_and_have_unique_seq(spark, tmp_path):
    store = BarStore(spark, str(tmp_path))
    watchlist_df = watchlist(spark, "A", "B")
    headers = [[name] for name in ("Date", "Open", "High", "Low", "Close", "Volume")]
    cells = [[str(day(day_number).date()), *"11111"] for day_number in range(1, 40)]
    downloads_df = create_df(
        spark,
        schemas.HISTORY_FRAMES_SCHEMA,
        [(1, "A", headers, cells), (2, "B", headers, cells)],
    )
    backfill_store(store, watchlist_df, downloads_df, HistoryRange(as_of=day(40)))
    payloads_df = payloads(
        spark,
        [
            (symbol, make_candle_payload((day_number, 2.0), (day_number + 1, 2.0)))
            for day_number in (39, 41)
            for symbol in "AB"
        ],
    )
    prepare_update(store, watchlist_df, payloads_df).commit()
    update_from_ticks(
        store,
        watchlist_df,
        create_df(spark, schemas.ALIASES_SCHEMA, []),
        ticks(spark, [(1, "A", 50 * 1440, 3.0, 0)]),
        day(60),
    )

    assert collect_sorted_rows(
        audit_store(store.read()), "symbol", "row_count", "late"
    ) == [("A", 43, 0), ("B", 42, 0)]
    assert store.read().select("seq").distinct().count() == 85


def test_watermark_filter_excludes_revisions_and_future_bars(spark, new_store):
    store = new_store([("A", 1, 1.0), ("A", 3, 1.0)])
    payloads_df = payloads(
        spark,
        [
            (
                "A",
                make_candle_payload(*[(day_number, 9.0) for day_number in range(2, 7)]),
            )
        ],
    )
    prepare_update(store, watchlist(spark, "A"), payloads_df).past_the_mark(
        day(5)
    ).commit()
    assert closes(store) == [("A", 1, 1.0), ("A", 3, 1.0), ("A", 4, 9.0), ("A", 5, 9.0)]


def test_backlog_restarted_after_failed_commit_matches_sequential_runs(
    spark, tmp_path, new_store, monkeypatch
):
    initial_bars = [("A", 1, 1.0), ("A", 1, 2.0), ("B", 1, 1.0)]
    watchlist_df = watchlist(spark, "A", "B", "C")
    payloads_df = payloads(
        spark,
        [
            ("A", make_candle_payload((2, 30.0), (3, 30.0)), 30),
            ("A", '{"s": "no_data"}', 10),
            ("B", make_candle_payload((2, 10.0)), 10),
            ("B", "", 10),
            ("A", make_candle_payload((2, 20.0)), 20),
            ("B", make_candle_payload((3, 20.0)), 20),
            ("C", make_candle_payload((1, 30.0)), 30),
        ],
    )
    sequential_store = new_store(initial_bars, "one_by_one")
    expected = []
    for batch_id in (10, 20, 30):
        batch_df = payloads_df.where(f"batch_id = {batch_id}")
        expected += [
            (batch_id, *row)
            for row in collect_sorted_rows(
                prepare_update(sequential_store, batch_df, batch_df)
                .commit()
                .drop("error")
            )
        ]

    store = new_store(initial_bars)
    backlog = UpdateBacklog(store, str(tmp_path / "reports"))
    backlog.catch_up(watchlist_df, payloads_df, max_runs=1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "overwrite", lambda *args, **kwargs: 1 / 0)
        backlog.catch_up(watchlist_df, payloads_df, max_runs=1)
    assert collect_sorted_rows(backlog.reports()) == expected[:2]

    restarted_backlog = UpdateBacklog(store, str(tmp_path / "reports"))
    for _ in range(2):
        restarted_backlog.catch_up(watchlist_df, payloads_df)
    assert restarted_backlog.last_finished_run() == 30
    assert collect_sorted_rows(restarted_backlog.reports()) == expected
    assert closes(store) == closes(sequential_store)


def test_update_from_ticks_adds_bars_once_per_configured_symbol(spark, new_store):
    store = new_store([("COIN", 1, 1.0), ("COIN", 1, 1.0)])
    aliases_df = create_df(spark, schemas.ALIASES_SCHEMA, [("COIN", "EX:COIN")])
    ticks_df = ticks(
        spark,
        [
            (
                day_number,
                "EX:COIN",
                (day_number - 1) * 1440 + 5,
                10.0 * day_number,
                9999,
            )
            for day_number in (1, 2, 3)
        ],
    )
    update_args = (
        store,
        watchlist(spark, "COIN", "EX:COIN"),
        aliases_df,
        ticks_df,
        day(3.5),
    )
    assert update_from_ticks(*update_args).count() == 3
    assert update_from_ticks(*update_args).isEmpty()
    assert closes(store) == [
        *[("COIN", 1, 1.0)] * 2,
        ("COIN", 2, 20.0),
        ("EX:COIN", 1, 10.0),
        ("EX:COIN", 2, 20.0),
    ]


def test_compaction_keeps_latest_complete_version(new_store):
    store = new_store(
        [
            ("A", 1, 1.0),
            ("A", 1, -2.0),
            ("A", 1, None),
            ("A", None, 3.0),
            ("B", 1, float("nan")),
        ]
    )
    assert collect_sorted_rows(compact_store(store), "c", "seq", "versions") == [
        (-2.0, 1, 2)
    ]
    assert collect_sorted_rows(compact_store(store), "c", "seq", "versions") == [
        (-2.0, 1, 1)
    ]
    assert closes(store) == [("A", 1, -2.0)]
