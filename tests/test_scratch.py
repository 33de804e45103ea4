import os

import pytest
from pyspark.sql.functions import col, desc, lit, repeat

from candlewake.operators.components import connect
from candlewake.operators.ranking import add_global_row_number
from candlewake.session import Scratch, get_checkpoint_dir
from tests.builders import collect_sorted_rows


def list_scratch_dirs(spark):
    return set(os.listdir(get_checkpoint_dir(spark).removeprefix("file:")))


@pytest.mark.parametrize("automatic", [-1, "10m"])
@pytest.mark.parametrize(("width", "is_broadcast"), [(1, True), (100_000, False)])
def test_join_side_is_broadcast_based_on_actual_size(
    spark, configure, capsys, width, is_broadcast, automatic
):
    configure("spark.sql.autoBroadcastJoinThreshold", automatic)
    with Scratch(spark) as scratch:
        right_df = scratch.join_side(
            spark.range(1000).withColumn("padding", repeat(lit("x"), width))
        )
        spark.range(9).join(right_df, "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_connected_components_keeps_only_final_checkpoint(spark):
    dirs_before = list_scratch_dirs(spark)
    components_df = connect(
        spark.range(9).select((col("id") + 1).alias("child"), col("id").alias("parent"))
    )
    assert collect_sorted_rows(components_df) == [(child, 0) for child in range(1, 10)]
    assert len(list_scratch_dirs(spark) - dirs_before) == 1


def test_global_row_numbers_are_consecutive_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    with Scratch(spark) as scratch:
        ranked_df, count = add_global_row_number(
            spark.range(1000), [desc("id")], "place", scratch, first=5
        )
        assert count == 1000 and collect_sorted_rows(ranked_df) == [
            (row_id, 1004 - row_id) for row_id in range(1000)
        ]
