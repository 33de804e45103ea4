"""Global row numbering without moving all data to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
)

from candlewake.session import Scratch

# `monotonically_increasing_id` stores the row offset in this many low bits, and the partition ID above them.
_ROW_OFFSET_BITS = 33


def add_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    scratch: Scratch,
    first: int = 1,
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers starting at `first` as `output_col`. Return the result and its row count.

    Rows are range-partitioned, sorted and numbered per partition. Only partition sizes are collected to the driver.
    """
    sorted_df = scratch.table(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    row_offset = col(output_col) % (1 << _ROW_OFFSET_BITS)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_starts = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=first,
    )
    partition_start = get(
        split(lit(",".join(map(str, partition_starts))), ",").cast("array<bigint>"),
        partition_id,
    )
    return sorted_df.withColumn(output_col, partition_start + row_offset), sum(
        partition_sizes.values()
    )
