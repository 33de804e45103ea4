"""Test that long series are read in small blocks, so no task sorts an entire input split."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from candlewake.sources.csv_files import CsvScan
from candlewake.sources.csv_lines import CsvFolder
from tests.builders import collect_sorted_rows


@pytest.mark.parametrize("split_bytes", ["128m", "3m"])
def test_long_file_rows_are_numbered_across_bounded_blocks(
    spark, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    # Synthetic bars whose volume equals their row number. A blank line follows every seventh row.
    lines = [
        f"2024-01-01 00:00:00,1.0,1.0,1.0,1.0,{n}\n" + "\n" * (n % 7 == 0)
        for n in range(1, 120_001)
    ]
    (tmp_path / "LONG.csv").write_text("time,o,h,l,c,v\n" + "".join(lines))
    (tmp_path / "SHORT.csv").write_text("time,o,h,l,c,v\n" + "".join(lines[:10]))

    df = CsvScan(spark, str(tmp_path)).rows()
    is_numbered_correctly = expr(
        "row_no = v AND line_no = 1 + v + floor((v - 1) / 7)"
    ).alias("in_place")
    assert collect_sorted_rows(df.groupBy("symbol", is_numbered_correctly).count()) == [
        ("LONG", True, 120_000),
        ("SHORT", True, 10),
    ]
    block_counts_df = (
        CsvFolder(spark, str(tmp_path)).lines().groupBy("file", "block").count()
    )
    assert block_counts_df.agg(F.max("count")).first()[0] <= 50_000
