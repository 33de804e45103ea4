"""A segmented series must produce exactly the same results as a single window over the full series."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, row_number, zeroifnull

from candlewake.operators import segments
from candlewake.operators.segments import (
    SEGMENT,
    SEGMENT_ROWS_SETTING,
    SegmentedSeries,
    with_row_number,
)
from tests.builders import create_df, collect_sorted_rows


def unsegmented_window():
    return Window.partitionBy("name").orderBy("time", "id")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share one name and time, and some names and times are null."""
    rng = random.Random(1)
    rows = [("hot", 500, index, rng.randrange(100)) for index in range(2000)]
    for index in range(2000, 6000):
        name = rng.choice(["hot", "hot", None, f"cold{index % 40}"])
        time = rng.choice([None, *range(0, 1000, 7)])
        rows.append((name, time, index, rng.choice([None, rng.randrange(10_000)])))
    rng.shuffle(rows)
    return create_df(spark, "name string, time int, id int, value int", rows)


@pytest.mark.parametrize(
    ("segment_rows", "reach"), [(1, 1), (40, 7), (10, 60), (1500, 3), (100_000, 5)]
)
def test_lookback_windows_span_segment_boundaries(
    skewed, configure, segment_rows, reach
):
    configure(SEGMENT_ROWS_SETTING, segment_rows)

    def build_lookback_columns(window):
        return {
            "back": lag("id", reach).over(window),
            "sum": F.sum("value").over(window.rowsBetween(-reach, 0)),
        }

    series = SegmentedSeries(skewed, ["name"], ["time", "id"], reach)
    assert series.is_cut == (segment_rows < 100_000)
    actual_df = series.finish(
        series.rows.withColumns(build_lookback_columns(series.window))
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        skewed.withColumns(build_lookback_columns(unsegmented_window()))
    )


def test_running_aggregates_span_segment_boundaries(skewed):
    series = SegmentedSeries(skewed, ["name"], ["time", "id"], reach=2)
    actual_df = series.with_earlier_sum(
        series.with_earlier_max(series.rows, top=col("value")), sum=col("value")
    )
    preceding_window = unsegmented_window().rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumns(
        {
            "top": F.max("value").over(preceding_window),
            "sum": zeroifnull(F.sum("value").over(preceding_window)),
            "last": lead("id").over(unsegmented_window()).isNull(),
        }
    )
    assert collect_sorted_rows(
        series.finish(actual_df.withColumn("last", series.is_last_row()))
    ) == collect_sorted_rows(expected_df)


def test_row_numbers_are_consecutive_across_segments(skewed):
    expected_df = skewed.withColumn("n", row_number().over(unsegmented_window()))
    assert collect_sorted_rows(
        with_row_number(skewed, ["name"], ["time", "id"], "n")
    ) == collect_sorted_rows(expected_df)


def test_segment_size_stays_within_tolerance_of_target(spark, configure):
    configure(SEGMENT_ROWS_SETTING, 5000)
    hot_key_df = spark.range(300_000).select(
        lit("hot").alias("name"), lit(0).alias("time"), "id"
    )
    sizes_df = (
        SegmentedSeries(hot_key_df, ["name"], ["time", "id"], reach=50)
        .rows.groupBy(SEGMENT)
        .count()
    )
    max_segment_rows, total_rows = sizes_df.agg(F.max("count"), F.sum("count")).first()
    assert max_segment_rows < 1.4 * 5000
    assert total_rows < 1.15 * 300_000


def test_segment_size_grows_to_respect_max_cuts(spark, monkeypatch):
    monkeypatch.setattr(segments, "MAX_CUTS", 10)
    hot_key_df = spark.range(50_000).withColumn("name", lit("hot"))
    series = SegmentedSeries(hot_key_df, ["name"], ["id"], reach=1)
    assert 5 <= series.rows.select(SEGMENT).distinct().count() <= 12
    assert (
        with_row_number(hot_key_df, ["name"], ["id"], "n")
        .where("n <> id + 1")
        .isEmpty()
    )
