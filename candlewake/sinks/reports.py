"""JSON reports for job runs."""

import json

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, count_if

from candlewake.files import SharedPath
from candlewake.sinks.documents import JSON_OPTIONS


def write_report(report: DataFrame, folder: str, is_failed: Column) -> DataFrame:
    """Write a report to a new directory and read it back.

    `symbols/` contains one JSON line per row, and `run.json` the totals. A run that reaches this point is
    marked ok no matter how many symbols match `is_failed`, since each failure is isolated and can be retried.
    """
    spark = report.sparkSession
    totals = Observation()
    observed_df = report.observe(
        totals, count("*").alias("symbols"), count_if(is_failed).alias("failed")
    )
    observed_df.write.options(**JSON_OPTIONS).json(f"{folder}/symbols")
    SharedPath(spark, f"{folder}/run.json").write_text(
        json.dumps({"ok": True, **totals.get})
    )
    return (
        spark.read.schema(report.schema)
        .options(**JSON_OPTIONS)
        .json(f"{folder}/symbols")
    )
