"""Small CSV files are read in a single whole-file scan and produce the same rows as a line-by-line read."""

import re

from pyspark.sql.functions import col

from candlewake import schemas
from candlewake.sinks.csv_store import write_csv_series
from candlewake.sources import csv_lines
from candlewake.sources.csv_files import CsvScan
from tests.builders import day, create_df, collect_sorted_rows, watchlist

# Synthetic, deliberately malformed files.
EDGE_CASE_FILES = {
    "EMPTY": b"",
    "ONLY_MARK": b"\xef\xbb\xbf",
    "ONLY_HEADER": b"time,c",
    "MARKS": b"\xef\xbb\xbf\xef\xbb\xbftime,c\n\xef\xbb\xbf2024-01-01,1\n",
    "BLANK_FIRST": b"\xef\xbb\xbf\r\ntime,c\n2024-01-01,1",
    "RETURNS": b"c,time\r\n1,2024-01-01\r\r\n\r\n2\r3\n \n\t\n\x00\n4,2024-01-02\r",
    "NOT_UTF8": b"\xef\xbb\xbfnote,time,c\ncaf\xe9,2024-01-01,1\n\xc3\xa9,2024-01-01,1\r\n\xf0\nx,2024-01-02,2\xe9",
    "QUOTES": b'" time ",c\n"2024-01-01","1\n2",3\n2024-01-02,\n2024-01-02,\n\n\n',
}


def test_whole_file_and_block_reads_match_for_malformed_files(
    spark, tmp_path, monkeypatch
):
    def collect_scan_results():
        scan = CsvScan(
            spark,
            str(tmp_path),
            watchlist(spark, *EDGE_CASE_FILES, *EDGE_CASE_FILES, None, "%51UOTES"),
        )
        binary_text_df = scan.rows().withColumn("text", col("text").cast("binary"))
        return (
            collect_sorted_rows(scan.files()),
            collect_sorted_rows(binary_text_df),
            collect_sorted_rows(scan.rows(needing=["time"]).drop("text")),
        )

    for symbol, content in EDGE_CASE_FILES.items():
        (tmp_path / f"{symbol}.csv").write_bytes(content)
    whole_file_results = collect_scan_results()
    assert [len(rows) for rows in whole_file_results] == [8, 16, 13]
    for long_file_bytes in (0, 40):
        monkeypatch.setattr(csv_lines, "_LONG_FILE_BYTES", long_file_bytes)
        assert collect_scan_results() == whole_file_results


def test_small_files_are_scanned_once(spark, tmp_path, configure, written_plans):
    configure("spark.sql.maxMetadataStringLength", 2000)
    (tmp_path / "A.csv").write_text("time,c\n2024-01-01,1\n")
    CsvScan(spark, str(tmp_path)).rows().write.parquet(str(tmp_path / "rows"))
    assert (
        len(re.findall(r"FileScan text .*file_size\S* <=", "".join(written_plans))) == 1
    )


def test_requested_files_are_shuffled_only_into_parsing_partitions(
    spark, tmp_path, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 1000)
    for symbol in "ABC":
        (tmp_path / f"{symbol}.csv").write_text("time,c\n" + "2024-01-01,1\n" * 250_000)
    CsvScan(spark, str(tmp_path), watchlist(spark, *"ABC")).rows().explain()
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out
    )
    assert len(partition_counts) == 2 and "1000" not in partition_counts


def test_export_preserves_duplicate_and_null_rows(spark, tmp_path):
    complete_row = (2, "A", day(1), *[1.0] * 5)
    null_row = (1, "A", *[None] * 6)
    write_csv_series(
        create_df(
            spark, schemas.BARS_SCHEMA, [null_row, complete_row, complete_row, null_row]
        ),
        str(tmp_path),
    )
    exported_rows = collect_sorted_rows(
        CsvScan(spark, str(tmp_path)).rows(), "row_no", "ts", "c"
    )
    assert exported_rows == [
        (1, day(1), 1.0),
        (2, day(1), 1.0),
        (3, None, None),
        (4, None, None),
    ]
