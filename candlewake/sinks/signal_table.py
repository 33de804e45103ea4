"""The catalog table of published signals, partitioned by bar date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from candlewake.catalog import ensure_namespace, sql_string
from candlewake.files import SharedPath
from candlewake.schemas import SIGNAL_RECORDS_SCHEMA
from candlewake.session import create_empty_df, materialized


class SignalTable:
    """Opens `namespace.name`, creating the namespace and table if missing. An existing table is left unchanged."""

    def __init__(
        self, spark: SparkSession, warehouse: str, namespace: str, name: str = "signals"
    ) -> None:
        self.spark = spark
        self.name = f"`{namespace}`.`{name}`"
        location = SharedPath(
            spark, f"{ensure_namespace(spark, warehouse, namespace)}/{name}"
        )
        if spark.catalog.tableExists(self.name):
            return
        has_files = location.exists()
        location.make_folder()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({SIGNAL_RECORDS_SCHEMA}, ts_date date) USING parquet "
            f"PARTITIONED BY (ts_date) LOCATION {sql_string(str(location))}"
        )
        if has_files:
            spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name).drop("ts_date")

    def append(self, records: DataFrame) -> None:
        """Append the records in a single write, without checking for duplicates."""
        self._by_day(records).write.insertInto(self.name)

    def unpublished(self, records: DataFrame) -> DataFrame:
        """Return the records whose (symbol, ts) is not in the table. Only matching date partitions are scanned."""
        published_df = self.spark.table(self.name).where(
            col("ts_date").isin(_collect_distinct_dates(records))
        )
        return records.join(published_df, ["symbol", "ts"], "left_anti")

    def replace_days(
        self, records: DataFrame, start_date: date, end_date: date
    ) -> None:
        """Overwrite only the partitions from `start_date` to `end_date`, inclusive, with the matching `records`."""
        in_date_range = col("ts").cast("date").between(start_date, end_date)
        with materialized(self.spark, records.where(in_date_range)) as incoming_df:
            stored_df = self.spark.table(self.name).where(
                col("ts_date").between(start_date, end_date)
            )
            stale_dates = set(_collect_distinct_dates(stored_df)) - set(
                _collect_distinct_dates(incoming_df)
            )
            writer = self._by_day(incoming_df).write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy("ts_date").mode("overwrite").parquet(self._location())
        self.spark.catalog.recoverPartitions(self.name)
        for day in stale_dates:
            empty_df = create_empty_df(self.spark, SIGNAL_RECORDS_SCHEMA)
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION (ts_date = '{day}') TABLE {{rows}}",
                rows=empty_df,
            )

    def _by_day(self, records: DataFrame) -> DataFrame:
        # Most records in a run share one date. Rebalancing splits that skewed partition and coalesces small ones.
        dated_df = records.select(
            *self.read().columns, col("ts").cast("date").alias("ts_date")
        )
        return dated_df.hint("rebalance", "ts_date")

    def _location(self) -> str:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}")
        return details.where(col("col_name") == "Location").first()["data_type"]


def _collect_distinct_dates(records: DataFrame) -> list[date]:
    """Collect the distinct dates in `records` to the driver. Dates have low cardinality, so the list stays small."""
    return records.agg(collect_set(col("ts").cast("date"))).first()[0]
