import csv
import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, expr

from candlewake.functions import numbers, symbols, times
from tests.builders import AWKWARD_SYMBOLS, create_df


def evaluate(spark, column_fn, inputs, input_type="string"):
    df = create_df(spark, f"x {input_type}", [(value,) for value in inputs])
    return df.select(column_fn(col("x"))).toArrow().column(0).to_pylist()


MIDNIGHT = datetime(2024, 1, 2)
MORNING = datetime(2024, 1, 2, 9, 30)
# This wall-clock time does not exist in the test session's time zone (DST gap).
DST_GAP_TIME = datetime(2024, 9, 8, 0, 30)
TIME_TEXTS = {
    "2024-01-02": (MIDNIGHT, MIDNIGHT, MIDNIGHT),
    " 2024-1-2 ": (MIDNIGHT, MIDNIGHT, MIDNIGHT),
    "2024-01-02 9:30:0": (MORNING, MORNING, MORNING),
    "2024-09-08 00:30:00": (DST_GAP_TIME, DST_GAP_TIME, DST_GAP_TIME),
    "2024-01-02T09:30:00": (None, MORNING, MORNING),
    "2024-01-02T09:30:00Z": (None, MORNING, MORNING),
    "2024-01-02 09:30:00-05:00": (None, datetime(2024, 1, 2, 14, 30), MORNING),
    "2024-01-02 09:30:00+0530": (None, datetime(2024, 1, 2, 4), MORNING),
    **dict.fromkeys(
        [
            "2024-02-30",
            "2024-01-02 24:00:00",
            "2024-01-02 09:30",
            "2024",
            "junk",
            "",
            None,
        ],
        [None] * 3,
    ),
}


@pytest.mark.parametrize(
    ("index", "parse"),
    list(
        enumerate(
            [times.parse_plain_time, times.parse_utc_time, times.parse_wall_clock]
        )
    ),
)
def test_time_parsers(spark, index, parse):
    assert evaluate(spark, parse, TIME_TEXTS) == [
        expected[index] for expected in TIME_TEXTS.values()
    ]


def test_epoch_seconds_round_trip_at_second_precision(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        DST_GAP_TIME.replace(microsecond=999_999),
        None,
    ]
    seconds = evaluate(spark, times.to_epoch_seconds, timestamps, "timestamp_ntz")
    assert seconds == [-1, 1_725_755_400, None]
    round_tripped = evaluate(
        spark, times.from_epoch_seconds, [*seconds, 1e18, math.nan], "double"
    )
    assert round_tripped == [
        datetime(1969, 12, 31, 23, 59, 59),
        DST_GAP_TIME,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("resolution", "start"),
    [
        ("5", datetime(2024, 9, 8, 0, 30)),
        ("60", datetime(2024, 9, 8)),
        ("D", datetime(2024, 9, 8)),
        ("W", datetime(2024, 9, 2)),
        ("M", datetime(2024, 9, 1)),
    ],
)
def test_period_start(spark, resolution, start):
    timestamp = datetime(2024, 9, 8, 0, 34, 59, 999_999)
    assert evaluate(
        spark,
        lambda ts: times.period_start(ts, resolution),
        [timestamp],
        "timestamp_ntz",
    ) == [start]


@pytest.mark.parametrize("resolution", ["0", "1441", "Y", "-5"])
def test_invalid_resolution_raises(spark, resolution):
    with pytest.raises(ValueError, match="resolution"):
        times.period_start("ts", resolution)


def test_timezone_aware_literal_is_converted_to_utc(spark):
    timestamp = MORNING.replace(tzinfo=timezone(timedelta(hours=2)))
    assert evaluate(spark, lambda _: times.time_literal(timestamp), [""]) == [
        datetime(2024, 1, 2, 7, 30)
    ]


def test_only_finite_decimals_parse_as_numbers(spark):
    valid = {
        " 1.5 ": 1.5,
        "-2": -2.0,
        "+.5": 0.5,
        "3.": 3.0,
        "1E-7": 1e-7,
        "1.7e308": 1.7e308,
    }
    invalid = ["1,204.50", "NaN", "inf", "1e999", "1d", "0x1p3", "-", "1 2", "", None]
    assert evaluate(spark, numbers.parse_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_escaped_names_are_non_hidden_file_names_and_round_trip(spark):
    escaped_names = evaluate(spark, symbols.escape_name, AWKWARD_SYMBOLS)
    assert all(
        name.isascii() and name[0] not in "._" and "/" not in name
        for name in escaped_names
    )
    assert escaped_names[:3] == ["EX:PAIR", "BRK.B", "^IDX"]
    file_names = [f"{name}.csv" for name in escaped_names]
    assert (
        evaluate(spark, lambda _: expr(symbols.symbol_from_path_sql("x")), file_names)
        == AWKWARD_SYMBOLS
    )
