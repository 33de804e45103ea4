"""Repartitioning that scales the partition count with the table to keep rows per task bounded.

Spark sizes tasks by compressed bytes, but bars use many times that much memory in a sort or hash table. Grouping by
a nearly unique key is worse: partial aggregation builds a hash table of each input split without reducing it.
Repartitioning first lets Spark group and sort within each partition, without another shuffle.

`row_count` only determines the partition count, so an estimate or an upper bound is sufficient.
"""

import math

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.candlewake.taskRows"
DEFAULT_TASK_ROWS = 250_000


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for `row_count` rows, or None to let Spark choose if they fit in one partition."""
    min_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return (
        max(min_partitions, spark.sparkContext.defaultParallelism)
        if min_partitions > 1
        else None
    )


def repartition_by_key(df: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Hash-partition `df` ahead of an aggregation, join or window on `key`. Small tables are returned unchanged."""
    num_partitions = estimate_num_partitions(df.sparkSession, row_count)
    return df.repartition(num_partitions, *key) if num_partitions else df


def repartition_by_range(df: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Range-partition `df` by `key`, regardless of its size. Sampling the range boundaries costs an extra scan."""
    num_partitions = estimate_num_partitions(df.sparkSession, row_count)
    return (
        df.repartitionByRange(num_partitions, *key)
        if num_partitions
        else df.repartitionByRange(*key)
    )
