import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from candlewake.operators.segments import SEGMENT_ROWS_SETTING
from candlewake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session that exposes edge cases: short segments, and a time zone where DST skips midnight."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/Santiago",
        SEGMENT_ROWS_SETTING: "150",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession):
    """Override session config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def written_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of each Parquet write in the test, including scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
