import uuid

import pytest

from candlewake.jobs import views
from candlewake.operators.signals import Crossover, compute_crossover_signals
from candlewake.sinks.csv_store import write_csv_series
from candlewake.sources.csv_files import read_all_prices
from candlewake.streaming.ingest import PriceLog
from candlewake.streaming.micro_batches import run_available_now
from tests.builders import (
    AWKWARD_SYMBOLS,
    approx_row,
    bars,
    day,
    random_walk,
    collect_sorted_rows,
)


@pytest.fixture
def define_views(spark, tmp_path):
    namespace = f"views_{uuid.uuid4().hex}"

    def define(symbols=None):
        views.define_raw_prices(
            spark,
            str(tmp_path / "warehouse"),
            namespace,
            str(tmp_path),
            symbols=symbols,
        )
        views.define_prices(spark, namespace)
        views.define_price_signals(spark, namespace)
        return namespace

    return define


def test_views_map_columns_by_position_and_can_be_redefined(
    spark, tmp_path, define_views
):
    (tmp_path / "data/raw/old").mkdir(parents=True)
    # Synthetic, intentionally malformed CSV files.
    (tmp_path / "data/raw/A.csv").write_text(
        'c,time\n 2024-1-2 ,"1",x,, 4 ,5,6\n  \n2024-01-03T00:00:00,1\n#N/A\n,2'
    )
    (tmp_path / "data/raw/old/A.csv").write_text("time\n2024-01-05 00:00:00\n")
    define_views()
    namespace = define_views()
    assert collect_sorted_rows(
        spark.sql(f"SELECT file_path, time_text, o, c FROM {namespace}.raw_prices")
    ) == [
        ("data/raw/A.csv", None, 2.0, None),
        ("data/raw/A.csv", " 2024-1-2 ", 1.0, 4.0),
        ("data/raw/A.csv", "#N/A", None, None),
        ("data/raw/A.csv", "2024-01-03T00:00:00", 1.0, None),
        ("data/raw/old/A.csv", "2024-01-05 00:00:00", None, None),
    ]
    signals_df = spark.sql(
        f"SELECT symbol, ts, sma_l, buy_signal FROM {namespace}.price_signals"
    )
    assert collect_sorted_rows(signals_df) == [
        (None, day(5), None, None),
        ("A", day(2), 4.0, False),
    ]


def test_signals_view_over_csv_export_matches_operator(spark, tmp_path, define_views):
    daily_bars = [
        ("LONG", day_number, close)
        for day_number, close in enumerate(random_walk(1, 500), 1)
    ]
    duplicate_ts_bars = [("LONG", 200, close) for close in random_walk(2, 400)]
    flat_bars = [
        ("FLAT", day_number, None if day_number == 70 else 100.1)
        for day_number in range(1, 200)
    ]
    bars_df = bars(
        spark,
        [
            *daily_bars,
            *duplicate_ts_bars,
            *flat_bars,
            *[(symbol, 1, 1.0) for symbol in AWKWARD_SYMBOLS],
        ],
    )
    write_csv_series(bars_df, str(tmp_path / "data/raw"))

    view_df = spark.table(f"{define_views()}.price_signals")
    expected = collect_sorted_rows(
        compute_crossover_signals(bars_df, Crossover(partial=True)), *view_df.columns
    )
    assert collect_sorted_rows(view_df) == [
        approx_row(row, rel=1e-12) for row in expected
    ]


def test_prices_view_prunes_files_by_symbol(spark, tmp_path, define_views, configure):
    write_csv_series(
        bars(spark, [(f"EX:{i}", 1, 1.0) for i in range(20)]),
        str(tmp_path / "data/raw"),
    )
    configure("spark.sql.files.openCostInBytes", "128m")
    closes_df = spark.table(f"{define_views()}.prices").select("symbol", "c")
    assert closes_df.rdd.getNumPartitions() == 20
    assert closes_df.where("symbol = 'EX:7'").rdd.getNumPartitions() == 1


def test_signals_view_prunes_files_by_symbol(spark, tmp_path, define_views):
    long_series = [
        (symbol, day_number, 1.0)
        for symbol in ("LONG", "LONGER")
        for day_number in range(400)
    ]
    write_csv_series(
        bars(spark, [*long_series, ("A", 1, 1.0), ("B", 1, 1.0)]),
        str(tmp_path / "data/raw"),
    )

    def count_after_deleting_files(signals_df, *symbols):
        # Spark has already listed these files, so reading one after deletion would fail.
        for symbol in symbols:
            (tmp_path / f"data/raw/{symbol}.csv").unlink()
        return len(collect_sorted_rows(signals_df))

    assert (
        count_after_deleting_files(
            spark.table(f"{define_views()}.price_signals").where("symbol = 'A'"), "B"
        )
        == 1
    )
    assert (
        count_after_deleting_files(
            spark.table(f"{define_views(['LONG'])}.price_signals"), "A", "LONGER"
        )
        == 400
    )


@pytest.mark.parametrize("padding", [0, 20_000], ids=["small_files", "large_files"])
def test_positional_readers_split_lines_consistently(
    spark, tmp_path, define_views, configure, padding
):
    configure("spark.sql.files.maxPartitionBytes", 5000)
    raw_dir = tmp_path / "data/raw"
    (raw_dir / "SUB.csv").mkdir(parents=True)
    # Synthetic, intentionally malformed CSV files.
    file_contents = {
        "BLANK.csv": "\n2024-01-01,1\n",
        "BARE.csv": "2024-01-01,9\r\n2024-01-01,2\r\n",
        "RETURN.csv": "time\n2024-01-01,3,\r2024-01-02,9\n",
        "SUB.csv/part-1.csv": "time\n2024-01-01,4\n",
    }
    for name, text in file_contents.items():
        (raw_dir / name).write_text(text + "\n" * padding, newline="")
    expected = [(None, 4.0), ("BARE", 2.0), ("BLANK", 1.0), ("RETURN", 3.0)]

    namespace = define_views()
    price_log = PriceLog(spark, str(tmp_path / "log"))
    for view in ("raw_prices", "prices", "price_signals"):
        assert (
            collect_sorted_rows(spark.table(f"{namespace}.{view}"), "symbol", "o")
            == expected
        )
    assert (
        collect_sorted_rows(read_all_prices(spark, str(raw_dir)), "symbol", "o")
        == expected
    )
    run_available_now(price_log.follow(str(raw_dir)), str(tmp_path / "checkpoint"))
    assert collect_sorted_rows(price_log.read(), "symbol", "o") == expected[1:]


def test_extreme_closes_affect_average_only_within_window(
    spark, tmp_path, define_views
):
    closes = [2e18, 4.0, 1e300, *[100.1] * 60]
    write_csv_series(
        bars(spark, [("A", day_number, c) for day_number, c in enumerate(closes, 1)]),
        str(tmp_path / "data/raw"),
    )
    rows = collect_sorted_rows(
        spark.table(f"{define_views()}.price_signals"),
        "ts",
        "sma_l",
        "buy_signal",
        "sell_signal",
    )
    assert [row[1] for row in rows[:3]] == pytest.approx([2e18, 1e18, 1e300 / 3])
    assert [row[1:] for row in rows[-8:]] == [(pytest.approx(100.1), False, False)] * 8


def test_views_reject_store_with_hidden_csv_file(tmp_path, define_views):
    (tmp_path / "data/raw").mkdir(parents=True)
    (tmp_path / "data/raw/_HID.csv").write_text("time\n2024-01-01\n")
    with pytest.raises(RuntimeError, match="_HID.csv"):
        define_views()


def test_managed_table_is_never_redefined(spark, define_views):
    table_name = f"{define_views()}.price_files"
    spark.sql(f"DROP TABLE {table_name}")
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="owns its data"):
        define_views()
    assert spark.table(table_name).count() == 3
