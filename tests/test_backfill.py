from datetime import datetime

import pytest
from pyspark.sql.functions import col

from candlewake import schemas
from candlewake.jobs.backfill import backfill_csv_store, backfill_store, clean_history
from candlewake.sinks.bar_store import BarStore
from candlewake.sources.history import HistoryRange
from tests.builders import bars, day, create_df, collect_sorted_rows, watchlist

PERIOD = HistoryRange(as_of=day(10))
COLUMN_NAMES = ["DATE", "open", "High", "LOW", "Close", "Adj Close", "Volume"]
HEADERS = [[name] for name in COLUMN_NAMES]
# Synthetic, deliberately dirty rows.
CELLS = [
    ["2024-01-03", "3", "4", "2", "3.5", "3.4", "300"],
    ["2024-01-02", "2", "3", "1", "oops", "2.4", "200"],
    ["2024-01-02 00:00:00-05:00", "x", "3", "1", " 2.5 ", "2.4"],
    ["2024-01-03", "9", "9", "9", "9", "9", "900"],
    ["2024-01-10", "9", "9", "9", "9", "9", "900"],
    ["junk", "1", "1", "1", "1", "1", "100"],
    None,
]


def make_downloads(spark, *rows):
    return create_df(
        spark,
        schemas.HISTORY_FRAMES_SCHEMA,
        [(frame_id, *row) for frame_id, row in enumerate(rows)],
    )


def test_supported_header_layouts_produce_same_bars(spark):
    valid_downloads = {
        "flat": (HEADERS, CELLS),
        "two_levels": ([["", None, name, "TICKER"] for name in COLUMN_NAMES], CELLS),
        "unnamed_time": ([["when"], *HEADERS[1:]], CELLS),
        "twice": (
            [["Close"], ["Datetime"], *HEADERS[1:]],
            [row and ["0", *row] for row in CELLS],
        ),
    }
    invalid_downloads = {
        "no_volume": (HEADERS[:-1], CELLS),
        "no_headers": (None, CELLS),
        "no_rows": (HEADERS[:2], []),
    }
    rows = [
        (symbol, *download)
        for symbol, download in (valid_downloads | invalid_downloads).items()
    ]
    downloads_df = make_downloads(
        spark, ("no_rows", HEADERS, CELLS), ("untracked", HEADERS, CELLS), *rows
    )

    cleaned_df, report_df = clean_history(
        watchlist(spark, *valid_downloads, *invalid_downloads, "absent"),
        downloads_df,
        PERIOD,
    )
    expected_bars = [
        (day(2), None, 3.0, 1.0, 2.5, None),
        (day(3), 3.0, 4.0, 2.0, 3.5, 300.0),
    ]
    assert collect_sorted_rows(cleaned_df, *schemas.BAR_COLUMNS) == [
        (symbol, *bar) for symbol in sorted(valid_downloads) for bar in expected_bars
    ]
    failures = {"no_volume": "missing_column", "no_headers": "missing_column"}
    failures |= {"no_rows": "no_data", "absent": "no_data"}
    assert (
        dict(collect_sorted_rows(report_df))
        == dict.fromkeys(valid_downloads, "written") | failures
    )


@pytest.fixture
def mixed_downloads(spark):
    return make_downloads(
        spark,
        ("GOOD", HEADERS, CELLS),
        ("JUNK", HEADERS, CELLS[-2:]),
        ("FAILS", HEADERS[:3], CELLS),
    )


def test_backfill_overwrites_series_even_when_no_valid_bars_remain(
    spark, tmp_path, mixed_downloads
):
    existing_bars = bars(
        spark, [(symbol, 7, 1.0) for symbol in ("GOOD", "JUNK", "FAILS", "OTHER")]
    )
    store = BarStore.create(spark, str(tmp_path), existing_bars)
    assert collect_sorted_rows(
        backfill_store(
            store, watchlist(spark, "GOOD", "JUNK", "FAILS"), mixed_downloads, PERIOD
        )
    ) == [
        ("FAILS", "missing_column", 1, 1, day(7), day(7)),
        ("GOOD", "written", 1, 2, day(2), day(3)),
        ("JUNK", "written", 1, 0, None, None),
        ("OTHER", "untracked", 1, 1, day(7), day(7)),
    ]


def test_csv_backfill_overwrites_files_only_for_successful_symbols(
    spark, tmp_path, mixed_downloads
):
    for symbol in ("GOOD", "JUNK", "FAILS"):
        (tmp_path / f"{symbol}.csv").write_text("earlier")
    expected_lines = b"2024-01-02 00:00:00,,3.0,1.0,2.5,\n2024-01-03 00:00:00,3.0,4.0,2.0,3.5,300.0\n"
    for _ in range(2):
        backfill_csv_store(
            str(tmp_path),
            watchlist(spark, "GOOD", "JUNK", "FAILS"),
            mixed_downloads,
            PERIOD,
        )
        assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
            "GOOD.csv": b"time,o,h,l,c,v\n" + expected_lines,
            "JUNK.csv": b"time,o,h,l,c,v\n",
            "FAILS.csv": b"earlier",
        }


@pytest.mark.parametrize(
    ("period", "years"),
    [
        (HistoryRange(as_of=datetime(2024, 2, 29)), [2022, 2023, 2024]),
        (HistoryRange(as_of=datetime(2024, 2, 28), period="12mo"), [2023]),
        (HistoryRange(as_of=datetime(2024, 3, 1), period="2d"), [2024]),
        (
            HistoryRange(as_of=datetime(2000, 1, 1), start=datetime(2024, 2, 28)),
            [2024, 2025],
        ),
        (HistoryRange(end=datetime(2022, 2, 28)), [2021]),
    ],
)
def test_ranges_are_half_open_and_explicit_bounds_override_period(spark, period, years):
    timestamps_df = create_df(
        spark,
        "ts timestamp_ntz",
        [(datetime(year, 2, 28),) for year in range(2021, 2026)],
    )
    assert [
        ts.year
        for (ts,) in collect_sorted_rows(
            timestamps_df.where(period.contains(col("ts")))
        )
    ] == years
