"""The signal log sorts each micro-batch once and produces the same signals regardless of segment boundaries."""

import math

import pytest
from pyspark.errors import StreamingQueryException

from candlewake import schemas
from candlewake.operators.signals import Crossover, compute_crossover_signals
from candlewake.operators.spreading import TASK_ROWS_SETTING
from candlewake.sinks.versioned_table import VersionedTable
from candlewake.streaming.micro_batches import run_available_now, read_parquet_stream
from candlewake.streaming.signals import SignalLog
from tests.builders import (
    bars,
    day,
    create_df,
    random_walk,
    collect_sorted_rows,
    make_daily_bars,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Yield a helper that writes any given bars to the landing directory and runs the stream at 500 rows per task."""
    landing_dir = str(tmp_path / "landing")

    def run_stream(log, bars_df=None):
        if bars_df is not None:
            bars_df.coalesce(1).write.mode("append").parquet(landing_dir)
        run_available_now(
            log.follow(read_parquet_stream(spark, landing_dir, schemas.BARS_SCHEMA)),
            str(tmp_path / "checkpoint"),
        )

    spark.conf.set(TASK_ROWS_SETTING, "500")
    yield run_stream
    spark.conf.unset(TASK_ROWS_SETTING)


def test_lookback_skips_segments_of_rejected_bars(spark, tmp_path, deliver):
    mostly_late_days = [300 + n if n % 90 == 0 else 1 for n in range(500)]
    ascending_late_days = list(range(1, 800))
    days = [
        *range(1, 300),
        *mostly_late_days,
        *ascending_late_days,
        None,
        *range(800, 1000),
    ]
    entries = [
        (symbol, n, c)
        for n, c in zip(days, random_walk(2, len(days)))
        for symbol in ("A", None)
    ]
    entries += [
        ("A", 2000, None),
        ("A", 2001, math.nan),
        ("A", 1500, 9.0),
        ("", 1, 1.0),
        ("", 1, 2.0),
    ]
    high_watermarks, accepted_seqs = {}, []
    for seq, (symbol, day_number, close) in enumerate(entries):
        if (
            day_number
            and close
            and math.isfinite(close)
            and day_number > high_watermarks.get(symbol, 0)
        ):
            high_watermarks[symbol] = day_number
            accepted_seqs.append(seq)

    input_df = bars(spark, entries)
    log = SignalLog(spark, str(tmp_path / "log"))
    with_duplicates_df = input_df.union(input_df.where("seq % 7 = 0"))
    for batch_filter in ("seq < 0", "seq < 3300", "seq >= 3300"):
        deliver(log, with_duplicates_df.where(batch_filter))
    expected_df = compute_crossover_signals(
        input_df.where(input_df.seq.isin(accepted_seqs))
    )
    assert collect_sorted_rows(log.read()) == collect_sorted_rows(
        expected_df, *log.read().columns
    )


def test_filters_bars_and_computes_signals_with_one_sort_and_one_write(
    spark, tmp_path, deliver, written_plans
):
    log = SignalLog(spark, str(tmp_path / "log"))
    deliver(log, make_daily_bars(spark, LONG=[1.0] * 900, SHORT=[1.0] * 100))
    assert log.read().count() == 1000
    (plan,) = [plan for plan in written_plans if "direction#" in plan]
    last_stage = plan.partition("Exchange")[0]
    assert (
        last_stage.count("Sort [") == 1
        and "max(ts#" in last_stage
        and "Union" in last_stage
    )


def test_failure_between_log_and_state_writes_loses_no_data(
    spark, tmp_path, deliver, monkeypatch
):
    def fail_overwrite(*_):
        raise RuntimeError("stopped")

    rule = Crossover(2, 3)
    input_df = make_daily_bars(spark, A=[3.0, 2.0, 1.0, 9.0, 1.0])
    log = SignalLog(spark, str(tmp_path / "log"), rule)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionedTable, "overwrite", fail_overwrite)
        deliver(log, input_df.where("seq < 3"))
    deliver(log)
    deliver(log, input_df.where("seq >= 3"))
    assert collect_sorted_rows(log.read()) == collect_sorted_rows(
        compute_crossover_signals(input_df, rule), *log.read().columns
    )


def test_close_is_evicted_from_state_when_later_bar_has_lower_seq(
    spark, tmp_path, deliver
):
    log = SignalLog(spark, str(tmp_path / "log"), Crossover(2, 3))
    for batch in (
        [(1, 1, 3.0), (9, 2, 50.0)],
        [(2, 3, 2.0)],
        [(10, 4, 1.0)],
        [(11, 5, 9.0)],
    ):
        deliver(
            log,
            create_df(
                spark,
                schemas.BARS_SCHEMA,
                [(seq, "A", day(n), c, c, c, c, 1.0) for seq, n, c in batch],
            ),
        )
    assert collect_sorted_rows(log.read().where("seq >= 10"), "sma_l", "direction") == [
        (2.0, "Hold"),
        (4.0, "Buy"),
    ]
