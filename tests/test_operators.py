import math
import random
import statistics
from datetime import datetime

import pytest

from candlewake import schemas
from candlewake.operators.components import connect
from candlewake.operators.incremental import (
    compute_fetch_windows,
    plan_fetch_requests,
    filter_to_fetch_windows,
)
from candlewake.operators.medians import compute_exact_medians
from candlewake.operators.resample import resample_bars, resample_ticks
from candlewake.operators.selection import keep_first, keep_last, get_latest_rows
from candlewake.operators.series import fill_calendar_days
from tests.builders import (
    bars,
    day,
    create_df,
    minute,
    collect_sorted_rows,
    make_daily_bars,
    ticks,
    watchlist,
)


@pytest.mark.parametrize("order", [["seq"], ["seq", "key"]])
def test_deduplication_does_not_mix_values_across_rows(spark, order):
    versions = [(1, 2, None, 2.0), (1, 1, 1.0, None), (None, 3, 3.0, 3.0)]
    df = create_df(spark, "key int, seq int, a double, b double", versions)
    assert collect_sorted_rows(keep_first(df, ["key"], order)) == [
        (None, 3, 3.0, 3.0),
        (1, 1, 1.0, None),
    ]
    assert collect_sorted_rows(keep_last(df, ["key"], order)) == [
        (None, 3, 3.0, 3.0),
        (1, 2, None, 2.0),
    ]


@pytest.mark.parametrize("count", [3, 1200])
def test_latest_rows_below_and_above_the_salting_threshold(spark, count):
    latest_df = get_latest_rows(
        make_daily_bars(spark, A=[float(n) for n in range(2000)], B=[7.0]), count
    )
    expected = [("A", recency, 2000.0 - recency) for recency in range(1, count + 1)]
    assert collect_sorted_rows(latest_df, "symbol", "recency", "c") == [
        *expected,
        ("B", 1, 7.0),
    ]


def test_fetch_requests_resolve_aliases_once_and_use_configured_symbol(spark):
    aliases_df = create_df(
        spark, schemas.ALIASES_SCHEMA, [("COIN-USD", "EX:COIN"), ("OLD", "COIN-USD")]
    )
    bars_df = bars(
        spark,
        [
            ("COIN-USD", 3, None),
            ("COIN-USD", 1, 5.0),
            ("EX:COIN", 9, 5.0),
            ("OLD", None, 1.0),
        ],
    )
    requests_df = plan_fetch_requests(
        watchlist(spark, "COIN-USD", "OLD", "OLD", ""), aliases_df, bars_df, day(10)
    )
    assert collect_sorted_rows(requests_df.drop("resolution")) == [
        ("", "", "stock", None, 1_673_308_800, 1_704_844_800),
        ("COIN-USD", "EX:COIN", "crypto", day(3), 1_704_240_001, 1_704_844_800),
        ("OLD", "COIN-USD", "stock", None, 1_673_308_800, 1_704_844_800),
    ]


def test_fetch_windows_exclude_watermark_and_include_current_time(spark):
    windows_df = compute_fetch_windows(
        watchlist(spark, "A", "NEW"), bars(spark, [("A", 3, 1.0)]), day(10)
    )
    incoming_keys = [
        ("A", 3),
        ("A", 4),
        ("A", 10),
        ("A", 11),
        ("NEW", -356),
        ("NEW", -355),
        ("OTHER", 5),
    ]
    filtered_df = filter_to_fetch_windows(
        bars(spark, [(*key, 1.0) for key in incoming_keys]), windows_df
    )
    assert collect_sorted_rows(filtered_df, "symbol", "ts") == [
        ("A", day(4)),
        ("A", day(10)),
        ("NEW", day(-355)),
    ]


def test_resample_ticks_breaks_ties_by_id(spark):
    trades = [
        (2, "A", 0, 3.0, 0),
        (1, "A", 0, 2.0, 0),
        (1, "A", 0, 2.0, 0),
        (3, "A", 5, 9.0, 700),
        (4, "A", 7, 1.0, 7),
    ]
    invalid_trades = [
        (5, "A", None, 5.0, 8),
        (6, "A", 8, 0.0, 8),
        (7, "A", 8, math.nan, 8),
    ]
    assert collect_sorted_rows(
        resample_ticks(ticks(spark, trades + invalid_trades), ["5", "7", "D"]).drop(
            "feed_symbol", "v"
        )
    ) == [
        ("5", minute(0), 2.0, 3.0, 2.0, 3.0, 2),
        ("5", minute(5), 9.0, 9.0, 1.0, 1.0, 2),
        ("7", minute(0), 2.0, 9.0, 2.0, 9.0, 3),
        ("7", minute(7), 1.0, 1.0, 1.0, 1.0, 1),
        ("D", minute(0), 2.0, 9.0, 1.0, 1.0, 4),
    ]


def test_weekly_and_monthly_resampling_skips_missing_values(spark):
    rows = [
        (1, "A", day(31), None, 5.0, math.nan, 4.0, None),
        (2, "A", day(32), 3.0, math.inf, 2.0, 6.0, 7.0),
    ]
    assert collect_sorted_rows(
        resample_bars(create_df(spark, schemas.BARS_SCHEMA, rows), ["W", "M"]).drop(
            "symbol"
        )
    ) == [
        ("M", datetime(2024, 1, 1), None, 5.0, None, 4.0, None, 1),
        ("M", datetime(2024, 2, 1), 3.0, None, 2.0, 6.0, 7.0, 1),
        ("W", datetime(2024, 1, 29), 3.0, 5.0, 2.0, 6.0, 7.0, 2),
    ]


def test_calendar_days_are_forward_filled_with_last_valid_close(spark):
    filled_df = fill_calendar_days(
        bars(spark, [("A", 1.5, 2.0), ("A", 1, 1.0), ("A", 2, -1.0), ("A", 4, 3.0)])
    )
    assert [
        row[1:] for row in collect_sorted_rows(filled_df, "bar_date", "c", "filled")
    ] == [
        (2.0, False),
        (2.0, True),
        (2.0, True),
        (3.0, False),
    ]


@pytest.mark.parametrize(("accuracy", "sortable_rows"), [(1000, 1_000_000), (20, 10)])
def test_medians_are_exact_regardless_of_pass_count(spark, accuracy, sortable_rows):
    rng = random.Random(5)
    groups = {
        f"size{size}": [rng.gauss(0, 1) for _ in range(size)]
        for size in (1, 2, 3, 4, 19, 20, 21, 999, 6000)
    }
    groups |= {
        "constant": [1.0] * 3000,
        "two_halves": [1.0] * 1500 + [2.0] * 1500,
        "heavy_middle": [1.0] * 2000 + [rng.uniform(0, 2) for _ in range(2000)],
        "heavy_edge": [0.0] * 1999 + [rng.uniform(1, 2) for _ in range(2001)],
    }
    df = create_df(
        spark,
        "name string, value double",
        [(name, x) for name, values in groups.items() for x in values],
    )
    medians_df = compute_exact_medians(
        df.repartition(5), ["name"], "value", accuracy, sortable_rows
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_shuffled_chain_and_hub_form_two_connected_components(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(500, spoke) for spoke in range(100, 300)],
    ]
    components_df = connect(
        create_df(
            spark, "child int, parent int", [(max(edge), min(edge)) for edge in edges]
        )
    )
    assert collect_sorted_rows(components_df) == [
        *[(n, 0) for n in range(1, 40)],
        *[(n, 100) for n in [*range(101, 300), 500]],
    ]
