"""DDL helpers for defining tables and views."""

from pyspark.sql import SparkSession

from candlewake.files import SharedPath


def sql_string(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_namespace(spark: SparkSession, warehouse: str, namespace: str) -> str:
    """Create the namespace if it does not exist, and return its location under `warehouse`."""
    if not namespace.isidentifier():
        raise ValueError(f"{namespace!r} is not a valid namespace name")
    location = str(SharedPath(spark, f"{warehouse}/{namespace}"))
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS `{namespace}` LOCATION {sql_string(location)}"
    )
    return location
