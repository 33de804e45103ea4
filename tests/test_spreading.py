"""Partition count scales with table size, so the number of rows per task stays bounded."""

import re

import pytest

from candlewake.analytics.store_health import audit_store, days_with_multiple_timestamps
from candlewake.operators.segments import SEGMENT_ROWS_SETTING
from candlewake.operators.spreading import TASK_ROWS_SETTING
from candlewake.plans.signals import crossover_signals
from tests.builders import bars, collect_sorted_rows


@pytest.fixture
def tasks_of(spark, capsys):
    """Set 100 rows per task and yield a helper that returns the partition count of each shuffle keyed on a column."""

    def get_partition_counts(df, column):
        df.explain()
        shuffle_pattern = rf"Exchange \w+partitioning\([^()]*\b{column}#[^()]*, (\d+)\)"
        return [
            int(count) for count in re.findall(shuffle_pattern, capsys.readouterr().out)
        ]

    spark.conf.set(TASK_ROWS_SETTING, "100")
    yield get_partition_counts
    spark.conf.unset(TASK_ROWS_SETTING)


def test_audit_partition_count_scales_with_store_size(spark, tasks_of):
    entries = [("LONG", index % 1500, 1.0) for index in range(1998)] + [
        ("UNTIMED", None, 1.0)
    ] * 2
    audit_df = audit_store(bars(spark, entries))
    metrics = collect_sorted_rows(
        audit_df, "symbol", "row_count", "no_time", "repeated", "late"
    )
    assert metrics == [("LONG", 1998, 0, 498, 498), ("UNTIMED", 2, 2, 0, 0)]
    assert (
        min(tasks_of(audit_df, "ts")) >= 20
        and min(tasks_of(audit_df, "_segment")) >= 20
    )


@pytest.mark.parametrize("segment_rows", [150, 1_000_000])
def test_repartitioning_adds_no_extra_shuffle_to_window(
    spark, small_tables, configure, tasks_of, segment_rows
):
    configure(SEGMENT_ROWS_SETTING, segment_rows)
    (partition_count,) = tasks_of(crossover_signals(spark, small_tables), "symbol")
    assert partition_count >= 100


def test_multiple_timestamps_report_partition_count_scales_with_store_size(
    spark, tasks_of
):
    entries = [("INTRADAY", index / 4, 1.0) for index in range(1995)]
    entries += [
        ("DAILY", 1, 1.0),
        ("DAILY", 1, 2.0),
        ("DAILY", 1.5, 3.0),
        ("DAILY", 2, 4.0),
        ("DAILY", 2, 5.0),
    ]
    days_df = days_with_multiple_timestamps(bars(spark, entries))
    assert collect_sorted_rows(
        days_df, "symbol", "bar_count", "first_close", "last_close"
    ) == [("DAILY", 2, 2.0, 3.0)]
    assert min(tasks_of(days_df, "symbol")) >= 20
