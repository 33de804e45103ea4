import json
import math
import re
import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from candlewake import schemas
from candlewake.jobs.maintenance import (
    REJECT_SCHEMA,
    migrate_csv_store,
    summarize_symbols,
)
from candlewake.jobs.update import (
    NO_TIME_HEADER_ERROR,
    UNWRITABLE_TIME_ERROR,
    update_csv_store,
)
from candlewake.sinks import csv_store
from candlewake.sinks.bar_store import BarStore
from candlewake.sinks.csv_store import write_csv_series
from candlewake.sinks.documents import read_summaries, restore_files, write_summaries
from candlewake.sinks.versioned_table import VersionedTable
from candlewake.sources.csv_files import CsvScan
from candlewake.sources.csv_lines import CsvFolder
from tests.builders import (
    AWKWARD_SYMBOLS,
    bars,
    make_candle_payload,
    day,
    create_df,
    payloads,
    collect_sorted_rows,
    make_daily_bars,
    watchlist,
)

# Synthetic CSV content with deliberately malformed rows.
DIRTY_CSV = (
    'note, c ,"time"\r\n"a,b",1,2024-01-01\r\n\r\n   \r\nx,oops,2024-01-02\r\nnote,c,time\r\n'
    "x, 3 ,2024-01-02 19:00:00-05:00,extra\r\nshort\r\nx,4,2024-1-1"
)


def read_folder_contents(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_scan_maps_columns_by_header_and_ignores_unrelated_files(spark, tmp_path):
    (tmp_path / "old").mkdir()
    for name in ("A.csv", "A.csv.bak", "A_summary.json", "old/A.csv", "UNTRACKED.csv"):
        (tmp_path / name).write_bytes(DIRTY_CSV.encode("utf-8-sig"))
    (tmp_path / "EMPTY.csv").touch()
    (tmp_path / "BLANK.csv").write_text("\ntime,c\n")
    scan = CsvScan(
        spark, str(tmp_path), watchlist(spark, "A", "A", "EMPTY", "BLANK", "ABSENT")
    )
    assert collect_sorted_rows(scan.files()) == [
        ("A", ["note", "c", "time"]),
        ("BLANK", [""]),
        ("EMPTY", []),
    ]
    assert collect_sorted_rows(
        scan.rows(), "symbol", "row_no", "line_no", "ts", "o", "c"
    ) == [
        ("A", 1, 2, day(1), None, 1.0),
        ("A", 2, 5, day(2), None, None),
        ("A", 3, 6, None, None, None),
        ("A", 4, 7, day(3), None, 3.0),
        ("A", 5, 8, None, None, None),
        ("A", 6, 9, day(1), None, 4.0),
        ("BLANK", 1, 2, None, None, None),
    ]


@pytest.mark.parametrize("folder", ["absent", "."])
def test_missing_or_empty_store_returns_no_rows(spark, tmp_path, folder):
    scan = CsvScan(spark, str(tmp_path / folder))
    assert scan.files().isEmpty() and scan.rows().isEmpty()
    assert dict(scan.rows().dtypes)["ts"] == "timestamp_ntz"


def test_line_order_is_preserved_across_input_splits(spark, tmp_path, configure):
    lines = [
        f"2024-01-01,{row_no}" + "\n" * (1 + (row_no % 7 == 0))
        for row_no in range(1, 1001)
    ]
    (tmp_path / "A.csv").write_text("time,c\n" + "".join(lines))
    configure("spark.sql.files.maxPartitionBytes", 1000)
    assert collect_sorted_rows(CsvScan(spark, str(tmp_path)).rows(), "row_no", "c") == [
        (n, float(n)) for n in range(1, 1001)
    ]


def test_export_round_trips_symbols_and_values(spark, tmp_path):
    values = (0.1 + 0.2, 1e-7, 1.2345678901234567e19, -0.0, math.nan)
    rows = [
        (seq, symbol, day(1), *values) for seq, symbol in enumerate(AWKWARD_SYMBOLS)
    ]
    folder = tmp_path / "with space+plus"
    write_csv_series(create_df(spark, schemas.BARS_SCHEMA, rows), str(folder))
    actual = collect_sorted_rows(
        CsvScan(spark, str(folder)).rows(), *schemas.BAR_COLUMNS
    )
    assert actual == [
        (symbol, day(1), *values[:4], None) for symbol in sorted(AWKWARD_SYMBOLS)
    ]
    assert all(
        (folder / f"{symbol}.csv").is_file() for symbol in ("EX:PAIR", "0700", "ÅLAND")
    )


def test_long_series_writes_single_file_and_can_be_overwritten_by_shorter_series(
    spark, tmp_path
):
    def read_stored_closes():
        return [
            c
            for _, c in collect_sorted_rows(
                CsvScan(spark, str(tmp_path), watchlist(spark, "A:B")).rows(),
                "row_no",
                "c",
            )
        ]

    write_csv_series(bars(spark, [("A:B", 1, 5.0), ("OTHER", 1, 6.0)]), str(tmp_path))
    other_file_stat = (tmp_path / "OTHER.csv").stat()
    entries = [("A:B", None, -1.0), *[("A:B", n, float(n)) for n in range(700, 0, -1)]]
    write_csv_series(bars(spark, entries), str(tmp_path))
    assert sorted(read_folder_contents(tmp_path)) == ["A:B.csv", "OTHER.csv"]
    assert read_stored_closes() == [*map(float, range(1, 701)), -1.0]

    write_csv_series(bars(spark, [("A:B", 1, 7.0)]), str(tmp_path))
    assert (tmp_path / "A:B.csv").is_file() and read_stored_closes() == [7.0]
    assert (tmp_path / "OTHER.csv").stat().st_mtime_ns == other_file_stat.st_mtime_ns


def test_failed_export_leaves_existing_files_unchanged(spark, tmp_path):
    bars_df = make_daily_bars(spark, A=[1.0], B=[2.0])
    write_csv_series(bars_df, str(tmp_path))
    before = read_folder_contents(tmp_path)
    failing_df = bars_df.repartition(2).withColumn(
        "c", when(col("c") > 1, raise_error("stop")).otherwise(9.0)
    )
    with pytest.raises(PySparkException, match="stop"):
        write_csv_series(failing_df, str(tmp_path))
    assert read_folder_contents(tmp_path) == before


def test_update_rewrites_only_files_with_new_bars(spark, tmp_path):
    for name in ("EX:A.csv", "QUIET.csv", "BAD.csv", "EX:A.csv.bak"):
        (tmp_path / name).write_text(DIRTY_CSV, newline="")
    (tmp_path / "FOREIGN.csv").write_text("Date,Close\n2024-01-01,1\n")
    before = read_folder_contents(tmp_path)
    payload_rows = [
        (symbol, make_candle_payload((3, 9.0)))
        for symbol in ("EX:A", "FOREIGN", "BAD", "007")
    ]
    watchlist_df = watchlist(spark, "EX:A", "QUIET", "FOREIGN", "BAD", "007")

    report_df = update_csv_store(
        spark,
        str(tmp_path),
        watchlist_df,
        payloads(spark, [*payload_rows, ("BAD", "")]),
    )
    assert collect_sorted_rows(report_df) == [
        ("007", True, None),
        ("BAD", False, "payload 5: not_json"),
        ("EX:A", True, None),
        ("FOREIGN", False, NO_TIME_HEADER_ERROR),
        ("QUIET", False, None),
    ]
    header = b"time,o,h,l,c,v\n"
    new_line = b"2024-01-03 00:00:00,9.0,9.0,9.0,9.0,9.0\n"
    retained_lines = b"2024-01-01 00:00:00,,,,4.0,\n2024-01-02 00:00:00,,,,,\n"
    assert read_folder_contents(tmp_path) == before | {
        "007.csv": header + new_line,
        "EX:A.csv": header + retained_lines + new_line,
    }


def test_update_scans_new_bars_once_without_materializing_them(
    spark, tmp_path, written_plans
):
    (tmp_path / "A.csv").write_text("time,c\n2024-01-01,1\n")
    report_df = update_csv_store(
        spark,
        str(tmp_path),
        watchlist(spark, "A"),
        payloads(spark, [("A", make_candle_payload((2, 2.0)))]),
    )
    report_df.write.parquet(str(tmp_path / "report"))
    scanned_columns = re.findall(r"FileScan parquet \[(.*?)\]", "".join(written_plans))
    assert (
        sum(
            "payload_id#" in columns and "candles#" in columns
            for columns in scanned_columns
        )
        == 1
    )
    assert not any("pos#" in columns for columns in scanned_columns)


@pytest.mark.parametrize("mark_time", [None, day(9)])
def test_update_with_duplicate_and_empty_input_writes_only_series_with_new_bars(
    spark, tmp_path, mark_time
):
    for symbol in ("A", "LATE", "NO_CLOSE", "FAR"):
        (tmp_path / f"{symbol}.csv").write_text(
            "time,c\n2024-01-02,1\n2024-01-02,\n,\n"
        )
    (tmp_path / "EMPTY.csv").touch()
    before = read_folder_contents(tmp_path)
    epoch_millis_payload = make_candle_payload((1, 1.0), (3, 3.0)).replace(
        "1704067200", "1704067200000"
    )
    payload_by_symbol = {
        "A": make_candle_payload((3, 3.0)),
        "LATE": make_candle_payload((1, 3.0)),
        "NO_CLOSE": make_candle_payload((3, None)),
    }
    payload_by_symbol |= {
        "FAR": epoch_millis_payload,
        "NO_TEXT": None,
        "NO_TIMES": make_candle_payload(),
    }
    payloads_df = payloads(spark, payload_by_symbol.items())
    watchlist_df = watchlist(spark, *payload_by_symbol, "A", "EMPTY", None)

    assert collect_sorted_rows(
        update_csv_store(
            spark,
            str(tmp_path),
            watchlist_df,
            payloads_df.union(payloads_df),
            mark_time,
        )
    ) == [
        (None, False, None),
        ("A", True, None),
        ("EMPTY", False, NO_TIME_HEADER_ERROR),
        ("FAR", False, UNWRITABLE_TIME_ERROR),
        ("LATE", mark_time is None, None),
        ("NO_CLOSE", False, None),
        ("NO_TEXT", False, "payload 5: not_json"),
        ("NO_TIMES", False, None),
    ]
    header = b"time,o,h,l,c,v\n"
    retained_line = b"2024-01-02 00:00:00,,,,,\n"
    line_suffix = b" 00:00:00,3.0,3.0,3.0,3.0,3.0\n"
    late_updates = (
        {}
        if mark_time
        else {"LATE.csv": header + b"2024-01-01" + line_suffix + retained_line}
    )
    assert read_folder_contents(tmp_path) == before | late_updates | {
        "A.csv": header + retained_line + b"2024-01-03" + line_suffix
    }


def test_existing_file_with_non_ascii_name_is_updated_in_place(spark, tmp_path):
    (tmp_path / "ÅLAND.csv").write_text("time,c\n2024-01-01,1\n")
    update_csv_store(
        spark,
        str(tmp_path),
        watchlist(spark, "ÅLAND"),
        payloads(spark, [("ÅLAND", make_candle_payload((2, 2.0)))]),
    )
    assert list(read_folder_contents(tmp_path)) == ["ÅLAND.csv"]
    assert collect_sorted_rows(CsvScan(spark, str(tmp_path)).rows(), "symbol", "c") == [
        ("ÅLAND", 1.0),
        ("ÅLAND", 2.0),
    ]


def test_series_file_is_replaced_atomically(spark, tmp_path, monkeypatch):
    write_csv_series(make_daily_bars(spark, A=[1.0] * 400), str(tmp_path))
    old_content = read_folder_contents(tmp_path)["A.csv"]
    snapshots = []
    original_copy = shutil.copyfileobj

    def publish_on_driver_and_snapshot(staged_df, publish):
        for _ in range(2):
            publish(iter(staged_df.toArrow().to_pylist()))
            snapshots.append((tmp_path / "A.csv").read_bytes())

    monkeypatch.setattr(csv_store, "run_for_effect", publish_on_driver_and_snapshot)
    monkeypatch.setattr(
        shutil,
        "copyfileobj",
        lambda *files: original_copy(*files)
        or snapshots.append((tmp_path / "A.csv").read_bytes()),
    )
    write_csv_series(make_daily_bars(spark, A=[2.0] * 700), str(tmp_path))
    new_content = read_folder_contents(tmp_path)["A.csv"]
    assert (
        new_content.count(b"\n") == 701
        and snapshots.count(old_content) > 3
        and set(snapshots) == {old_content, new_content}
    )


def test_spark_hidden_files_are_read_and_updated_in_place(spark, tmp_path):
    for name in ("_H.csv", ".D.csv", "EX:A.csv"):
        (tmp_path / name).write_text("time,c\r\n2024-01-01,1\r\n", newline="")
    update_csv_store(
        spark,
        str(tmp_path),
        watchlist(spark, "_H"),
        payloads(spark, [("_H", make_candle_payload((2, 2.0)))]),
    )
    assert sorted(read_folder_contents(tmp_path)) == [".D.csv", "EX:A.csv", "_H.csv"]
    actual = collect_sorted_rows(CsvScan(spark, str(tmp_path)).rows(), "symbol", "c")
    assert actual == [(".D", 1.0), ("EX:A", 1.0), ("_H", 1.0), ("_H", 2.0)]


def test_symbol_filter_prunes_files(spark, tmp_path, configure):
    write_csv_series(
        bars(spark, [(symbol, 1, 1.0) for symbol in AWKWARD_SYMBOLS]), str(tmp_path)
    )
    configure("spark.sql.files.openCostInBytes", "128m")
    folder = CsvFolder(spark, str(tmp_path))
    symbol_filters = AWKWARD_SYMBOLS, ["Q'T"], ["ABSENT"]
    partition_counts = [
        folder.lines(watchlist(spark, *symbols)).rdd.getNumPartitions()
        for symbols in symbol_filters
    ]
    assert partition_counts == [len(AWKWARD_SYMBOLS), 1, 0]


def test_out_of_range_timestamp_fails_symbol_update(spark, tmp_path):
    epoch_millis_payload = make_candle_payload((1, 1.0)).replace(
        "1704067200", "1704067200000"
    )
    report_df = update_csv_store(
        spark,
        str(tmp_path),
        watchlist(spark, "A"),
        payloads(spark, [("A", epoch_millis_payload)]),
    )
    assert collect_sorted_rows(report_df) == [("A", False, UNWRITABLE_TIME_ERROR)]


def test_migration_accounts_for_every_line_and_is_idempotent(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/A.csv").write_text(DIRTY_CSV, newline="")
    (tmp_path / "csv/EMPTY.csv").touch()
    store = BarStore(spark, str(tmp_path / "store"))
    rejects_path = str(tmp_path / "rejects")
    for _ in range(2):
        report_df = migrate_csv_store(str(tmp_path / "csv"), store, rejects_path)
    assert collect_sorted_rows(report_df) == [
        ("A", 6, 2, 1, 1, 2, day(1), day(3)),
        ("EMPTY", 0, 0, 0, 0, 0, None, None),
    ]
    assert collect_sorted_rows(store.bars(), "ts", "c") == [
        (day(1), 4.0),
        (day(3), 3.0),
    ]
    assert collect_sorted_rows(
        VersionedTable(spark, rejects_path, REJECT_SCHEMA, ["symbol"])
        .read()
        .drop("symbol")
    ) == [
        ("A.csv", 2, '"a,b",1,2024-01-01', "superseded"),
        ("A.csv", 5, "x,oops,2024-01-02", "no_close"),
        ("A.csv", 6, "note,c,time", "bad_time"),
        ("A.csv", 8, "short", "bad_time"),
    ]


def test_summaries_preserve_nulls_and_are_overwritten_per_symbol(spark, tmp_path):
    bars_df = bars(
        spark, [("0700", 1.000001, 2.0), ("0700", 2, math.nan), ("0700", None, 3.0)]
    )
    summaries_df = summarize_symbols(watchlist(spark, *AWKWARD_SYMBOLS), bars_df)
    write_summaries(summaries_df, str(tmp_path))
    assert collect_sorted_rows(
        read_summaries(spark, str(tmp_path), summaries_df.schema)
    ) == collect_sorted_rows(summaries_df)
    assert collect_sorted_rows(summaries_df.where("bar_count > 0")) == [
        ("0700", 3, day(1.000001), day(2), 2.0)
    ]
    empty_summary = {
        "symbol": "A B",
        "bar_count": 0,
        "first_ts": None,
        "last_ts": None,
        "last_close": None,
    }
    assert json.loads((tmp_path / "A B_summary.json").read_text()) == empty_summary

    before = read_folder_contents(tmp_path)
    write_summaries(watchlist(spark, "A B"), str(tmp_path))
    assert read_folder_contents(tmp_path) == before | {
        "A B_summary.json": b'{"symbol":"A B"}'
    }


def test_restore_prevents_path_traversal(spark, tmp_path):
    # Synthetic malicious paths.
    archive_df = create_df(
        spark,
        schemas.FILE_ARCHIVE_SCHEMA,
        [("../up.csv", "1"), ("/root.csv", "2"), ("a/b.csv.gz", "3\r\n")],
    )
    restore_files(archive_df, str(tmp_path / "store"))
    assert read_folder_contents(tmp_path) == {
        "store/%../up.csv": b"1",
        "store/%/root.csv": b"2",
        "store/a/b.csv.gz": b"3\r\n",
    }
