import json
import uuid

import pytest

from candlewake import schemas
from candlewake.cli import main
from candlewake.plans.sql import load_reference_queries
from candlewake.sinks.bar_store import BarStore
from candlewake.sinks.csv_store import write_csv_series
from tests.builders import (
    bars,
    make_candle_payload,
    day,
    create_df,
    payloads,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize("kind", [[], ["--csv"]], ids=["bar_store", "csv_store"])
def test_backfill_update_and_publish_produce_signals_from_empty_store(
    spark, small_tables, tmp_path, capsys, kind
):
    namespace = f"cli_{uuid.uuid4().hex}"

    def run_job(job, *options):
        common_args = [
            "--data",
            small_tables,
            "--store",
            str(tmp_path / "store"),
            "--report",
            str(tmp_path / job),
            *kind,
        ]
        main([job, *common_args, *options], spark)
        return json.loads(capsys.readouterr().out)

    assert run_job("backfill", "--as-of", "2025-06-01")["ok"]
    assert run_job("update")["failed"] > 0
    publish_result = run_job(
        "publish",
        "--warehouse",
        str(tmp_path),
        "--namespace",
        namespace,
        "--as-of",
        "2025-07-01",
    )
    assert publish_result["failed"] == 0
    expected = run_sql(
        load_reference_queries()["backfill_update_publish"], small_tables
    ).drop_columns("stored_bars")
    assert_same_rows(
        spark.table(f"{namespace}.signals").drop("ts_date").toArrow(), expected
    )

    with pytest.raises(SystemExit, match="holds a report"):
        run_job("update")


def test_bars_round_trip_through_compaction_export_views_and_migration(
    spark, tmp_path, capsys
):
    source_path, target_path, csv_dir = (
        str(tmp_path / name) for name in ("first", "second", "data/raw")
    )
    BarStore.create(
        spark,
        source_path,
        bars(
            spark,
            [("EX:A", 1, 1.0), ("EX:A", 1, 2.0), ("007", 2, 3.0), ("007", 3, None)],
        ),
    )
    namespace = f"cli_{uuid.uuid4().hex}"
    expected = [("007", 3.0), ("EX:A", 2.0)]

    main(["compact", "--store", source_path], spark)
    assert "/data/00000001-" in capsys.readouterr().out
    main(["export", "--store", source_path, "--csv-folder", csv_dir], spark)
    main(
        [
            "views",
            "--store",
            str(tmp_path),
            "--warehouse",
            str(tmp_path),
            "--namespace",
            namespace,
        ],
        spark,
    )
    assert (
        collect_sorted_rows(spark.table(f"{namespace}.prices"), "symbol", "c")
        == expected
    )
    output_args = [
        "--rejects",
        str(tmp_path / "rejects"),
        "--report",
        str(tmp_path / "report"),
    ]
    main(
        ["migrate", "--csv-folder", csv_dir, "--store", target_path, *output_args],
        spark,
    )
    assert (
        collect_sorted_rows(BarStore(spark, target_path).bars(), "symbol", "c")
        == expected
    )


@pytest.mark.parametrize("kind", [[], ["--csv"]], ids=["bar_store", "csv_store"])
def test_requests_update_and_summaries_use_existing_store(spark, tmp_path, kind):
    store_path = str(tmp_path / "store")
    existing_bars = bars(spark, [("COIN", 1, 1.0), ("COIN", 2, 2.0)])
    if kind:
        write_csv_series(existing_bars, store_path)
    else:
        BarStore.create(spark, store_path, existing_bars)
    create_df(spark, schemas.ALIASES_SCHEMA, [("COIN", "EX:COIN")]).write.parquet(
        str(tmp_path / "symbol_aliases.parquet")
    )
    payloads_df = payloads(
        spark, [("COIN", make_candle_payload((0, 9.0), (3, 3.0), (9, 9.0)))]
    )
    payloads_df.write.parquet(str(tmp_path / "candle_payloads.parquet"))
    common_args = [
        "--data",
        str(tmp_path),
        "--store",
        store_path,
        "--symbols",
        "COIN",
        *kind,
    ]
    as_of_args = ["--as-of", "2024-01-05"]

    main(
        [
            "requests",
            *common_args,
            *as_of_args,
            "--resolution",
            "60",
            "--output",
            str(tmp_path / "requests"),
        ],
        spark,
    )
    requests_df = spark.read.parquet(str(tmp_path / "requests"))
    assert collect_sorted_rows(requests_df) == [
        ("COIN", "EX:COIN", "crypto", "60", day(2), 1704153601, 1704412800)
    ]
    main(
        [
            "update",
            *common_args,
            *as_of_args,
            "--past-the-mark",
            "--report",
            str(tmp_path / "report"),
        ],
        spark,
    )
    main(["summaries", *common_args], spark)
    summary = json.loads((tmp_path / "store/COIN_summary.json").read_text())
    assert (summary["bar_count"], summary["last_close"]) == (3, 3.0)


def test_explicit_range_is_backfilled_and_published_to_named_table(
    spark, small_tables, tmp_path
):
    common_args = ["--data", small_tables, "--store", str(tmp_path / "store")]
    namespace = f"cli_{uuid.uuid4().hex}"
    main(
        [
            "backfill",
            *common_args,
            "--start",
            "2024-01-02",
            "--end",
            "2024-01-04",
            "--report",
            str(tmp_path / "first"),
        ],
        spark,
    )
    assert {
        ts.date()
        for (ts,) in collect_sorted_rows(
            BarStore(spark, str(tmp_path / "store")).read(), "ts"
        )
    } == {
        day(2).date(),
        day(3).date(),
    }
    table_args = [
        "--warehouse",
        str(tmp_path),
        "--namespace",
        namespace,
        "--table",
        "fast",
    ]
    main(
        ["publish", *common_args, *table_args, "--report", str(tmp_path / "second")],
        spark,
    )
    assert not spark.table(f"{namespace}.fast").isEmpty()


def test_runs_plan_by_name(spark, small_tables, tmp_path):
    main(
        [
            "run",
            "price_jumps",
            "--data",
            small_tables,
            "--output",
            str(tmp_path / "jumps"),
        ],
        spark,
    )
    actual = spark.read.parquet(str(tmp_path / "jumps")).toArrow()
    assert_same_rows(
        actual, run_sql(load_reference_queries()["price_jumps"], small_tables)
    )
