from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, length, lit, raise_error, when

from candlewake.sinks.versioned_table import ConcurrentWriteError, VersionedTable
from tests.builders import create_df, collect_sorted_rows

SCHEMA = "name string, value int"


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path / "a table"), SCHEMA, ["name"], partition=length("name")
    )
    table.overwrite(
        table.snapshot(),
        create_df(spark, SCHEMA, [("a", 1), ("a", 1), ("b", 2), ("c", 3)]),
    )
    return table


def test_missing_table_reads_as_empty_with_schema(spark, tmp_path):
    df = VersionedTable(spark, str(tmp_path / "absent"), SCHEMA, ["name"]).read()
    assert df.dtypes == [("name", "string"), ("value", "int")]
    assert df.isEmpty()


def test_replace_preserves_existing_files_and_snapshot_isolation(
    spark, table, tmp_path
):
    original_df = table.read()
    base_snapshot = table.snapshot()
    file_contents = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    table.replace(
        base_snapshot,
        create_df(spark, SCHEMA, [("a", 9)]),
        create_df(spark, "name string", [("a",), ("b",)]),
    )
    assert collect_sorted_rows(table.read()) == [("a", 9), ("c", 3)]
    assert collect_sorted_rows(original_df) == [("a", 1), ("a", 1), ("b", 2), ("c", 3)]
    assert all(path.read_bytes() == content for path, content in file_contents.items())


def test_snapshot_folder_count_stays_bounded(spark, table):
    for value in range(10, 14):
        table.replace(
            table.snapshot(),
            create_df(spark, SCHEMA, [("b", value)]),
            progress={"job": value},
        )
        snapshot = table.append(
            table.snapshot(), create_df(spark, SCHEMA, [("b", -value)])
        )
        assert len(snapshot.folders) == 2
    assert collect_sorted_rows(table.read()) == [
        ("a", 1),
        ("a", 1),
        ("b", -13),
        ("b", 13),
        ("c", 3),
    ]
    assert table.snapshot().has_applied({"job": 13})
    assert not table.snapshot().has_applied({"job": 14})


def test_failed_write_leaves_table_unchanged(spark, table):
    rows_before = collect_sorted_rows(table.read())
    failing_df = table.read().withColumn(
        "value", when(col("name") == "c", raise_error("stop")).otherwise(0)
    )
    with pytest.raises(PySparkException, match="stop"):
        table.overwrite(table.snapshot(), failing_df)
    assert collect_sorted_rows(table.read()) == rows_before


def test_exactly_one_concurrent_writer_commits(spark, table):
    base_snapshot = table.snapshot()

    def try_write(value):
        try:
            table.replace(base_snapshot, create_df(spark, SCHEMA, [("a", value)]))
        except ConcurrentWriteError:
            return None
        return value

    with ThreadPoolExecutor(4) as pool:
        (committed_value,) = filter(None, pool.map(try_write, [11, 12, 13, 14]))
    assert collect_sorted_rows(table.read()) == [
        ("a", committed_value),
        ("b", 2),
        ("c", 3),
    ]


def test_external_files_are_read_in_place_and_never_marked_obsolete(spark, tmp_path):
    create_df(spark, SCHEMA, [("a", 1), ("b", 2)]).write.parquet(
        str(tmp_path / "existing")
    )
    table = VersionedTable(spark, str(tmp_path / "table"), SCHEMA, ["name"])
    snapshot = table.replace(
        table.adopt(str(tmp_path / "existing")), create_df(spark, SCHEMA, [("a", 9)])
    )
    assert table.obsolete_folders() == []
    table.overwrite(snapshot, table.read())
    assert collect_sorted_rows(table.read()) == [("a", 9), ("b", 2)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "existing"))) == [
        ("a", 1),
        ("b", 2),
    ]
    assert table.obsolete_folders() == [
        f"file:{tmp_path}/table/{folder}" for folder in snapshot.folders
    ]


def test_small_commits_do_not_rewrite_large_partition(spark, table):
    large_df = spark.range(100_000).select(
        col("id").cast("string").alias("name"), lit(0).alias("value")
    )
    large_partition_folders = table.overwrite(table.snapshot(), large_df).folders_of(
        {"5"}
    )
    for value in range(1, 6):
        snapshot = table.replace(
            table.snapshot(),
            create_df(spark, SCHEMA, [("0", value), (str(value), value)]),
        )
    assert snapshot.folders_of({"5"}) == large_partition_folders
    assert (
        table.read().count() == 100_000 and table.read(partitions={"1"}).count() == 10
    )
    assert collect_sorted_rows(table.read().where("value > 0")) == [
        ("0", 5),
        *[(str(value), value) for value in range(1, 6)],
    ]
