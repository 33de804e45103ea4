"""Deduplication and top-N selection by key. Each operator reduces its input before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode_outer,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

_NUM_SALT_BUCKETS = 1024


def keep_first(
    df: DataFrame, key: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row for each key, plus any `extra_aggs` computed over all rows with that key."""
    return _deduplicate_by_key(df, key, order, min_by, extra_aggs)


def keep_last(
    df: DataFrame, key: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row for each key, plus any `extra_aggs` computed over all rows with that key."""
    return _deduplicate_by_key(df, key, order, max_by, extra_aggs)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column | str, Column | str], Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key]
    if len(order) == 1:
        # Flat numeric buffers let Spark use a hash aggregate. The order column must not be null.
        return df.groupBy(*key).agg(
            *[agg_func(name, order[0]).alias(name) for name in value_cols], *extra_aggs
        )
    deduplicated = df.groupBy(*key).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("_kept"), *extra_aggs
    )
    return deduplicated.select("*", "_kept.*").drop("_kept")


def get_latest_rows(
    df: DataFrame,
    count: int,
    key: Sequence[str] = ("symbol",),
    order: Sequence[str] = ("ts", "seq"),
) -> DataFrame:
    """Return the latest `count` rows for each key, ranked in `recency` with 1 as the latest.

    Spark's window group limit reduces each input partition to `count` rows per key before the shuffle.
    Above that optimization's threshold, a salted first pass is used instead.
    """
    if count < 1:
        raise ValueError(f"count must be positive, not {count}")

    def limit_per_group(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            *[desc(name) for name in order]
        )
        ranked = candidates.withColumn("recency", row_number().over(window))
        return ranked.where(col("recency") <= count)

    if count > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(df, *key, pmod(xxhash64(*order), lit(_NUM_SALT_BUCKETS)))
    return limit_per_group(df, *key)


def with_column_no_pushdown(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that later filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression once per
    reference. It does not push a filter below a generator whose output the filter reads.
    """
    return df.withColumn(output_col, explode_outer(array(expr)))
