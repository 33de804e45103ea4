"""Filter to tracked symbols and resolve their feed aliases.

Watchlists and alias tables grow with the market, so these joins have no broadcast hints. Spark
broadcasts a side that is under its size threshold, and otherwise shuffles and splits skewed keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from candlewake.functions.symbols import asset_class
from candlewake.operators.joins import skew_join


def distinct_symbols(df: DataFrame) -> DataFrame:
    """Return the distinct symbols, compared exactly without trimming or case folding."""
    return df.select("symbol").distinct()


def filter_to_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return rows whose symbol is in `symbols`."""
    return skew_join(df, distinct_symbols(symbols), ["symbol"], "left_semi")


def exclude_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return rows whose symbol is not in `symbols`."""
    return skew_join(df, distinct_symbols(symbols), ["symbol"], "left_anti")


def resolve_aliases(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `feed_symbol` and its `asset_class`. Aliases are not resolved recursively."""
    return (
        skew_join(df, aliases.select("symbol", "feed_symbol"), ["symbol"], "left")
        .withColumn("feed_symbol", coalesce("feed_symbol", "symbol"))
        .withColumn("asset_class", asset_class("feed_symbol"))
    )
