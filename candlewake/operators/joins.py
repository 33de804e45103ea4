"""A skew-tolerant join for enriching a large table with lookup data by key, such as symbol."""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that hot keys are split across tasks, even when `lookup_df` is too large to broadcast.

    A plain shuffle join shares its partitioning with any adjacent join, aggregation or window on the same
    key. Adaptive query execution (AQE) then skips splitting skewed partitions, since that would break the
    shared partitioning. This join also shuffles on a hash of the join key, seeded by the input column names
    and join type, so adjacent operators cannot reuse its partitioning and the plan stays deterministic.
    Key comparison is null-safe, as in `groupBy`.

    Materialize `lookup_df` if it is filtered from a large table. Spark can then tell when it is small
    or empty, and broadcast it without shuffling `df`.
    """
    key_aliases = {key: f"_fact_{key}" for key in on}
    seed = lit(zlib.crc32(repr((df.columns, lookup_df.columns, how)).encode()))
    key_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    left_keys, right_keys = zip(
        *(
            _cast_keys_to_common_type(df, lookup_df, key, alias)
            for key, alias in key_aliases.items()
        )
    )
    hash_condition = xxhash64(seed, *left_keys) == xxhash64(seed, *right_keys)
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        [hash_condition, *key_conditions],
        how,
    ).drop(*key_aliases.values())


def _cast_keys_to_common_type(
    df: DataFrame, lookup_df: DataFrame, key: str, lookup_key: str
) -> tuple[Column, Column]:
    """Cast both join keys to a common type, since equal int and bigint values hash differently."""
    if dict(df.dtypes).get(key) == dict(lookup_df.dtypes).get(key):
        return col(key), col(lookup_key)
    common_type = df.select(key).union(lookup_df.select(key)).schema[0].dataType
    return col(key).cast(common_type), col(lookup_key).cast(common_type)
