"""Incremental loading: high-water marks, fetch windows and upserts of new bars into stored series."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from candlewake.functions.times import (
    from_epoch_seconds,
    time_literal,
    to_epoch_seconds,
)
from candlewake.operators.joins import skew_join
from candlewake.operators.selection import keep_last
from candlewake.operators.universe import (
    distinct_symbols,
    resolve_aliases,
    filter_to_symbols,
)

# Backfill period for a symbol with no stored bars.
COLD_START_LOOKBACK = timedelta(days=365)

_BAR_KEY = ["symbol", "ts"]


def get_high_water_marks(bars: DataFrame) -> DataFrame:
    """Return `symbol, last_ts`: each symbol's latest stored timestamp, regardless of that row's close."""
    return bars.groupBy("symbol").agg(F.max("ts").alias("last_ts"))


def compute_fetch_windows(
    symbols: DataFrame,
    bars: DataFrame,
    now: datetime,
    cold_start_lookback: timedelta = COLD_START_LOOKBACK,
) -> DataFrame:
    """Return the inclusive time range still to load for each symbol, in epoch seconds."""
    start = coalesce(
        to_epoch_seconds("last_ts") + 1,
        to_epoch_seconds(time_literal(now - cold_start_lookback)),
    )
    high_water_marks = distinct_symbols(symbols).join(
        get_high_water_marks(bars), "symbol", "left"
    )
    return high_water_marks.withColumns(
        {"from_epoch": start, "to_epoch": to_epoch_seconds(time_literal(now))}
    )


def plan_fetch_requests(
    symbols: DataFrame,
    aliases: DataFrame,
    bars: DataFrame,
    now: datetime,
    resolution: str = "D",
) -> DataFrame:
    """Build each symbol's next feed request: feed symbol, asset class, resolution and time range."""
    requests = resolve_aliases(compute_fetch_windows(symbols, bars, now), aliases)
    return requests.withColumn("resolution", lit(resolution)).select(
        "symbol",
        "feed_symbol",
        "asset_class",
        "resolution",
        "last_ts",
        "from_epoch",
        "to_epoch",
    )


def filter_to_fetch_windows(bars: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the bars that fall within their symbol's fetch window."""
    in_window = col("ts").between(
        from_epoch_seconds("from_epoch"), from_epoch_seconds("to_epoch")
    )
    return skew_join(bars, windows, ["symbol"]).where(in_window).select(*bars.columns)


def union_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union stored and incoming bars by column name, adding a boolean `incoming` column."""
    return stored.withColumn("incoming", lit(False)).unionByName(
        incoming.withColumn("incoming", lit(True)), allowMissingColumns=True
    )


def upsert_bars(
    stored: DataFrame,
    incoming: DataFrame,
    order_by: Sequence[str] = ("payload_id", "pos"),
    symbols: DataFrame | None = None,
) -> DataFrame:
    """Upsert incoming bars into the stored series, keeping one whole row per symbol and timestamp.

    Incoming bars take precedence. Duplicates resolve to the last incoming bar by `order_by`, or else the stored
    bar with the highest `seq`. Null timestamps count as one key. Symbols with no incoming bars need no rewrite
    and are not returned. Pass the `symbols` of `incoming`, if known, to avoid scanning it twice.
    """
    versions = union_bars(
        filter_to_symbols(stored, incoming if symbols is None else symbols), incoming
    )
    precedence = struct(
        "incoming", when(col("incoming"), struct(*order_by)).alias("order"), "seq"
    )
    row_struct = struct(*(name for name in versions.columns if name != "incoming"))
    return (
        versions.groupBy(*_BAR_KEY)
        .agg(max_by(row_struct, precedence).alias("bar"))
        .select("bar.*")
    )


def drop_stale_bars(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest version of each incoming bar, unless one from the same or a later payload is stored."""
    stored_versions = stored.where(col("payload_id").isNotNull()).select(
        *_BAR_KEY, col("payload_id").alias("stored_id")
    )
    is_stale = col("payload_id") <= col("stored_id")
    latest = keep_last(incoming, _BAR_KEY, ["payload_id", "pos"])
    return (
        latest.join(stored_versions, _BAR_KEY, "left")
        .where(~is_stale.eqNullSafe(True))
        .drop("stored_id")
    )


def row_counts(bars: DataFrame, output_col: str) -> DataFrame:
    """Count rows per symbol, including duplicates and null timestamps."""
    return bars.groupBy("symbol").agg(count("*").alias(output_col))
