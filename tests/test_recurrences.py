"""Compare computations that depend on the full series history with sequential reference implementations."""

import math
import statistics
from fractions import Fraction

import pytest

from candlewake.analytics.exponential import ema_crossover_signals
from candlewake.analytics.store_health import clipped_return_outliers
from candlewake.analytics.trailing_stop import trailing_stop_trades
from candlewake.operators.segments import SEGMENT_ROWS_SETTING
from candlewake.operators.signals import Crossover
from tests.builders import (
    approx_row,
    bars,
    day,
    random_walk,
    collect_sorted_rows,
    make_daily_bars,
)
from tests.test_signals import reference_signals

DIRTY_BARS = [
    ("WALK", 5, 999.0),
    ("WALK", None, 1.0),
    ("WALK", 5.5, 0.0),
    ("WALK", 6.5, math.nan),
    ("NONE", 1, None),
]


@pytest.fixture(autouse=True)
def several_batches_for_each_segment(configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)


def make_dirty_series(spark, closes):
    """Build bars from each symbol's closes, preceded by one superseded bar and several invalid bars."""
    entries = [
        (symbol, day_no, c)
        for symbol, values in closes.items()
        for day_no, c in enumerate(values, 1)
    ]
    return bars(spark, DIRTY_BARS + entries)


@pytest.mark.parametrize("segment_rows", [3, 150, 100_000])
def test_ema_crossover_signals_match_reference(spark, configure, segment_rows):
    configure(SEGMENT_ROWS_SETTING, segment_rows)
    closes = {
        "FLAT": [100.1] * 400,
        "ONE": [5.0],
        "STEP": [1e6, *[1e-3] * 900],
        "WALK": random_walk(1, 700),
    }
    expected = []
    for values in closes.values():
        short_ema = values[0]
        long_ema = values[0]
        previous_side = 0
        for close in values:
            short_ema = short_ema + 2 / 21 * (close - short_ema)
            long_ema = long_ema + 2 / 51 * (close - long_ema)
            side = (
                0
                if abs(short_ema - long_ema) <= 1e-9 * long_ema
                else math.copysign(1, short_ema - long_ema)
            )
            expected.append(
                (
                    close,
                    short_ema,
                    long_ema,
                    (
                        "Hold"
                        if side in (0, previous_side)
                        else "Buy" if side > 0 else "Sell"
                    ),
                )
            )
            previous_side = side
    actual = [
        row[2:]
        for row in collect_sorted_rows(
            ema_crossover_signals(make_dirty_series(spark, closes))
        )
    ]
    assert actual == [approx_row(row, rel=1e-11) for row in expected]


def reference_trailing_stop_trades(closes, rule):
    trades, position = [], None
    for day_no, (close, (_, _, direction)) in enumerate(
        zip(closes, reference_signals(closes, rule), strict=True), 1
    ):
        if position:
            position[2] = max(position[2], close)
            if Fraction(str(close)) <= Fraction(str(position[2])) * Fraction(9, 10):
                trades.append((*position, day(day_no), close, close / position[1]))
                position = None
        elif direction == "Buy":
            position = [day(day_no), close, close]
    return trades + (
        [(*position, None, None, closes[-1] / position[1])] if position else []
    )


@pytest.mark.parametrize("segment_rows", [5, 37, 400, 100_000])
def test_trailing_stop_trades_match_reference(spark, configure, segment_rows):
    configure(SEGMENT_ROWS_SETTING, segment_rows)
    rule = Crossover(2, 5)
    closes = {
        "CALM": random_walk(2, 3000, step=0.003),
        "EXACT": [1.0] * 5 + [1.3, 1.17000001, 1.17, 1.0],
        "NEVER": [5.0] * 20,
        "RISING": [10.0] * 5 + [float(n) for n in range(11, 900)],
        "WALK": random_walk(1, 2000),
        "WILD": random_walk(3, 1000, step=0.08),
    }
    expected = [
        (symbol, *trade)
        for symbol, values in closes.items()
        for trade in reference_trailing_stop_trades(values, rule)
    ]
    assert ("EXACT", day(6), 1.3, 1.3, day(8), 1.17, 1.17 / 1.3) in expected
    assert (
        collect_sorted_rows(
            trailing_stop_trades(make_dirty_series(spark, closes), rule=rule)
        )
        == expected
    )


def test_sigma_clipping_detects_outliers_masked_by_larger_ones(spark):
    closes = random_walk(4, 600, step=0.01)
    closes[100], closes[300], closes[500] = (
        closes[100] * 1000,
        closes[300] * 2,
        closes[500] * 1.1,
    )
    remaining_returns = {
        day_no: math.log(b / a)
        for day_no, (a, b) in enumerate(zip(closes, closes[1:], strict=False), 2)
    }
    expected = []
    for clipping_pass in range(1, len(closes)):
        mean, stddev = statistics.fmean(remaining_returns.values()), statistics.pstdev(
            remaining_returns.values()
        )
        outlier_days = [
            day_no
            for day_no, value in remaining_returns.items()
            if abs(value - mean) > 5 * stddev
        ]
        if not outlier_days:
            break
        expected += [
            (
                "WALK",
                day(n).date(),
                pytest.approx(remaining_returns.pop(n)),
                clipping_pass,
            )
            for n in outlier_days
        ]
    assert {row[3] for row in expected} == {1, 2, 3}
    bars_df = make_daily_bars(
        spark,
        WALK=closes,
        FLAT=[3.3] * 50,
        ONE=[1.0],
        DOUBLING=[2.0**n for n in range(40)],
    )
    assert collect_sorted_rows(clipped_return_outliers(bars_df)) == expected
