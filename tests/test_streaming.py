"""Streaming tests for late, duplicate and out-of-order data, restarts and replayed batches."""

import os

import pytest

from candlewake import schemas
from candlewake.operators.signals import Crossover, compute_crossover_signals
from candlewake.sinks.bar_store import BarStore
from candlewake.streaming.ingest import PriceLog
from candlewake.streaming.micro_batches import run_available_now, read_parquet_stream
from candlewake.streaming.signals import CurrentSignals, ProvisionalSignals, SignalLog
from candlewake.streaming.trades import FeedSessions, LiveBars
from tests.builders import (
    bars,
    day,
    create_df,
    minute,
    payloads,
    random_walk,
    collect_sorted_rows,
    make_daily_bars,
    ticks,
    watchlist,
)

RULE = Crossover(2, 3)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to the landing directory and processes them, resuming from the checkpoint."""
    landing_dir = str(tmp_path / "landing")
    checkpoint_dir = tmp_path / "checkpoint"

    def run_stream(df, build_query, replay=False):
        df.coalesce(1).write.mode("append").parquet(landing_dir)
        run_available_now(
            build_query(read_parquet_stream(spark, landing_dir, df.schema.toDDL())),
            str(checkpoint_dir),
        )
        if replay:
            # Simulate a crash after the batch was written but before it was committed to the checkpoint.
            last_batch_id = max(
                int(path.name) for path in checkpoint_dir.glob("commits/[0-9]*")
            )
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (checkpoint_dir / "commits" / name).unlink(missing_ok=True)
            run_available_now(
                build_query(read_parquet_stream(spark, landing_dir, df.schema.toDDL())),
                str(checkpoint_dir),
            )

    return run_stream


def test_each_csv_file_is_loaded_once_regardless_of_mtime(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    log = PriceLog(spark, str(tmp_path / "prices"))
    (raw_dir / "old").mkdir(parents=True)
    for name, mtime in (("EX:A.csv", 2e9), ("old/B.csv", 2e9), ("007.csv", 1e9)):
        (raw_dir / name).write_text(
            "time,o\n2024-01-01,1\n2024-01-01,1\n2024-01-02T00:00:00,2\n"
        )
        os.utime(raw_dir / name, (mtime, mtime))
        run_available_now(log.follow(str(raw_dir)), str(tmp_path / "checkpoint"))
    assert (
        collect_sorted_rows(log.read(), "symbol", "o")
        == [("007", 1.0)] * 2 + [("EX:A", 1.0)] * 2
    )


def test_file_with_old_mtime_is_read_and_rewrites_only_its_bucket(
    spark, tmp_path, deliver
):
    log = SignalLog(spark, str(tmp_path / "log"))
    landing_dir = tmp_path / "landing"
    deliver(
        make_daily_bars(spark, **{f"S{index}": [1.0] for index in range(60)}),
        log.follow,
    )
    existing_files = set(landing_dir.glob("*.parquet"))
    bars(spark, [("S1", 2, 2.0)]).write.mode("append").parquet(str(landing_dir))
    for path in set(landing_dir.glob("*.parquet")) - existing_files:
        os.utime(path, (1e9, 1e9))
    run_available_now(
        log.follow(read_parquet_stream(spark, str(landing_dir), schemas.BARS_SCHEMA)),
        str(tmp_path / "checkpoint"),
    )

    assert log.read().count() == 61
    first_bucket_count, second_bucket_count = (
        len(list(write_dir.glob("part=*")))
        for write_dir in sorted((tmp_path / "log/recent/data").iterdir())
    )
    assert first_bucket_count > 10 and second_bucket_count == 1


def test_signal_log_matches_batch_result_for_accepted_bars(spark, tmp_path, deliver):
    accepted = [
        ("A", day_number, close)
        for day_number, close in enumerate(random_walk(1, 400), 1)
    ]
    rejected = [("A", 999, None), ("A", None, 5.0), ("A", 3, 5.0), ("A", 30, 5.0)]
    input_df = bars(spark, [*accepted[:30], *rejected, *accepted[30:], *rejected])
    log = SignalLog(spark, str(tmp_path / "log"))
    deliver(input_df.where("seq < 33"), log.follow)
    deliver(input_df.where("seq >= 33"), log.follow, replay=True)
    assert collect_sorted_rows(log.read()) == collect_sorted_rows(
        compute_crossover_signals(input_df.where("c <> 5")), *log.read().columns
    )


def test_current_signals_include_late_and_revised_bars(spark, tmp_path, deliver):
    input_df = bars(
        spark,
        [
            ("A", 5, 1.0),
            *[("A", n, 10.0) for n in (1, 2, 3, 4)],
            ("A", 5, 13.0),
            ("B", 1, 2.0),
        ],
    )
    signals = CurrentSignals(spark, str(tmp_path / "current"), RULE)

    def build_query(stream_df):
        return signals.follow(stream_df, watchlist(spark, "A", "B"))

    deliver(input_df.where("seq >= 4"), build_query)
    assert collect_sorted_rows(signals.read(), "symbol", "sma_l", "direction") == [
        ("A", None, "Hold"),
        ("B", None, "Hold"),
    ]
    deliver(input_df.where("seq < 4"), build_query)
    assert collect_sorted_rows(signals.read(), "close", "sma_l", "direction") == [
        (2.0, None, "Hold"),
        (13.0, 11.0, "Buy"),
    ]


def test_provisional_signals_use_latest_trade_and_store_snapshot(
    spark, tmp_path, deliver
):
    signals = ProvisionalSignals(spark, str(tmp_path / "signals"), RULE)
    aliases_df = create_df(spark, schemas.ALIASES_SCHEMA, [("A", "EX:A")])
    store = BarStore.create(
        spark, str(tmp_path / "store"), make_daily_bars(spark, A=[10.0, 10.0])
    )
    day_4_start_minute = 3 * 1440

    def build_query(stream_df):
        return signals.follow(stream_df, watchlist(spark, "A"), aliases_df, store)

    deliver(
        ticks(
            spark,
            [(5, "EX:A", day_4_start_minute + 9, 13.0, 0), (6, "EX:A", 0, 2.0, 0)],
        ),
        build_query,
    )
    store.append(store.snapshot(), bars(spark, [("A", 3, 10.0), ("A", 4, 1.0)]))
    deliver(
        ticks(
            spark, [(7, "EX:A", day_4_start_minute + 1, 7.0, 0), (8, "EX:A", 1, 3.0, 0)]
        ),
        build_query,
    )
    assert collect_sorted_rows(signals.read().drop("symbol")) == [
        (day(1).date(), 3.0, None, None, "Hold"),
        (day(4).date(), 13.0, 11.5, 11.0, "Buy"),
    ]


def test_live_bars_drop_duplicates_and_quarantine_late_trades(spark, tmp_path, deliver):
    live_bars = LiveBars(spark, str(tmp_path / "live"))
    first_tick = (1, "A", 0.5, 5.0, 0.5)
    future_dated_tick = (2, "A", 9000, 1.0, 1)
    deliver(ticks(spark, [first_tick, first_tick, future_dated_tick]), live_bars.follow)
    tick_at_cutoff = (3, "A", 0.25, 4.0, 10.25)
    late_tick = (4, "A", 0.25, 99.0, 10.26)
    deliver(
        ticks(spark, [first_tick, tick_at_cutoff, late_tick, (5, "A", 500, 6.0, 500)]),
        live_bars.follow,
        replay=True,
    )
    deliver(ticks(spark, [first_tick]), live_bars.follow)
    assert collect_sorted_rows(live_bars.read(), "ts", "o", "h", "c", "trades") == [
        (minute(0), 4.0, 5.0, 5.0, 2),
        (minute(500), 6.0, 6.0, 6.0, 1),
        (minute(9000), 1.0, 1.0, 1.0, 1),
    ]
    assert collect_sorted_rows(live_bars.late_ticks(), "tick_id") == [(4,)]


def test_on_time_trade_is_included_when_its_file_arrives_days_late(
    spark, tmp_path, deliver
):
    live_bars = LiveBars(spark, str(tmp_path / "live"))
    for trade in [
        (1, "A", 9000, 1.0, 9000),
        (2, "A", 9001, 1.0, 9001),
        (3, "A", 5, 2.0, 5),
    ]:
        deliver(ticks(spark, [trade]), live_bars.follow)
    assert collect_sorted_rows(live_bars.read(), "ts") == [
        (minute(5),),
        (minute(9000),),
        (minute(9001),),
    ]


def test_late_trade_merges_two_sessions(spark, tmp_path, deliver):
    sessions = FeedSessions(spark, str(tmp_path / "sessions"))
    initial_ticks = [
        (1, "A", 0, 1.0, 0),
        (2, "A", 60, 1.0, 60),
        (3, "A", 90.01, 1.0, 91),
        (4, "B", 5, 1.0, 5),
    ]
    deliver(ticks(spark, initial_ticks), sessions.follow)
    assert sessions.read().count() == 4
    deliver(
        ticks(spark, [initial_ticks[0], (5, "A", 30, 1.0, 5000)]),
        sessions.follow,
        replay=True,
    )
    assert collect_sorted_rows(sessions.read()) == [
        ("A", minute(0), minute(60), 3),
        ("A", minute(90.01), minute(90.01), 1),
        ("B", minute(5), minute(5), 1),
    ]
