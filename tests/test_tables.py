import pytest
from pyspark.sql.functions import col, sha2

from candlewake.sources.tables import MarketTables


@pytest.mark.parametrize("files", [1, 8])
def test_payloads_are_repartitioned_only_when_file_count_is_low(
    spark, tmp_path, capsys, files
):
    # Use hash digests as synthetic payloads because they compress poorly.
    payload_col = sha2(col("id").cast("string"), 512).alias("payload")
    tables = MarketTables(spark, str(tmp_path))
    spark.range(10_000, numPartitions=files).select(payload_col).write.parquet(
        tables.path("candle_payloads")
    )
    tables.payloads.explain()
    assert ("Exchange" in capsys.readouterr().out) == (
        files == 1 and spark.sparkContext.defaultParallelism > 1
    )
    assert tables.payloads.distinct().count() == 10_000
