"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from candlewake.operators.segments import SEGMENT_ROWS_SETTING
from candlewake.operators.universe import exclude_symbols, filter_to_symbols
from candlewake.plans import backtests, monitoring, signals, steps
from tests.builders import watchlist


@pytest.fixture
def explain(spark, small_tables, capsys):
    def get_physical_plan(plan):
        plan(spark, small_tables).explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_signals_use_one_shuffle_and_one_sort(explain, configure):
    for segment_rows in (150, 1_000_000):
        configure(SEGMENT_ROWS_SETTING, segment_rows)
        plan = explain(signals.crossover_signals)
        assert (
            plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1
        )


def test_window_sweep_has_same_shuffle_count_as_single_rule(explain):
    sweep_plan = explain(backtests.window_sweep)
    single_rule_plan = explain(backtests.strategy_performance)
    assert sweep_plan.count("Exchange") == single_rule_plan.count("Exchange")


@pytest.mark.parametrize("plan", [steps.project_signal_record])
def test_latest_rows_apply_window_group_limit_before_shuffle(explain, plan):
    assert re.search(r"WindowGroupLimit .*Partial", explain(plan))


def test_scans_use_column_pruning_and_predicate_pushdown(explain):
    plan = explain(monitoring.price_jumps)
    assert (
        "ReadSchema: struct<seq:bigint,symbol:string,ts:timestamp_ntz,c:double>" in plan
    )
    assert "GreaterThan(c,0.0)" in plan


@pytest.mark.parametrize(
    "plan",
    [
        signals.weekly_confirmed_signals,
        signals.crossovers_missed_by_publish,
        backtests.signal_fill_prices,
        monitoring.store_quality_audit,
        steps.upsert_bars,
    ],
)
def test_plans_use_equi_joins_and_no_python_udfs(explain, plan):
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", explain(plan))


@pytest.mark.parametrize("plan", [signals.market_breadth, steps.upsert_bars])
def test_unbounded_tables_have_no_broadcast_hints(explain, configure, plan):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Broadcast" not in explain(plan)


def test_shuffle_joins_split_skewed_symbol_partitions(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    symbol = when(col("id") % 4 > 0, "HOT").otherwise((col("id") % 1000).cast("string"))
    skewed_df = spark.range(0, 200_000, 1, 8).select(symbol.alias("symbol"), "id")

    filtered_df = exclude_symbols(
        filter_to_symbols(skewed_df, skewed_df), watchlist(spark, "0")
    )
    totals_df = filtered_df.groupBy("symbol").agg(F.sum("id"))
    assert len(totals_df.collect()) == 250
    totals_df.explain()
    assert capsys.readouterr().out.count("SortMergeJoin(skew=true)") == 2
