"""Reports on candle feed failures and revisions, and their impact on stored bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from candlewake.functions.numbers import finite_or_null, same_price
from candlewake.operators.incremental import get_high_water_marks
from candlewake.operators.joins import skew_join
from candlewake.operators.segments import SegmentedSeries
from candlewake.operators.selection import keep_last, get_latest_rows
from candlewake.operators.series import clean_series, filter_priced_bars
from candlewake.operators.signals import DEFAULT_RULE, Crossover, with_signals
from candlewake.operators.universe import resolve_aliases
from candlewake.schemas import OHLCV
from candlewake.session import materialize
from candlewake.sources.payloads import (
    validate_payloads,
    decode_candles,
    is_complete,
    get_latest_candles,
)

_BAR_KEY = ["symbol", "ts"]


def feed_health_by_run(payloads: DataFrame, aliases: DataFrame) -> DataFrame:
    """Summarize invalid, empty and usable payloads by batch and asset class."""
    is_invalid = col("reason").isNotNull()
    bar_count = zeroifnull(array_size(F.filter("candles", is_complete)))
    validated = validate_payloads(payloads.distinct()).select(
        "batch_id", "symbol", "reason", bar_count.alias("bars")
    )
    return (
        resolve_aliases(validated, aliases)
        .groupBy("batch_id", "asset_class")
        .agg(
            count("*").alias("payloads"),
            count_if(is_invalid).alias("bad_payloads"),
            count_if(~is_invalid & (col("bars") == 0)).alias("empty_payloads"),
            F.sum("bars").alias("bar_count"),
            count_distinct(when(is_invalid, col("symbol"))).alias("failed_symbols"),
        )
    )


def bars_behind_watermark(bars: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return `late` and `revised` candles at or before the high-water mark, which incremental requests skip."""
    candles = get_latest_candles(
        decode_candles(validate_payloads(payloads)).select(
            *_BAR_KEY, "payload_id", "pos", "c"
        )
    )
    behind_watermark = skew_join(candles, get_high_water_marks(bars), ["symbol"]).where(
        col("ts") <= col("last_ts")
    )
    behind_watermark = materialize(
        behind_watermark.select(*_BAR_KEY, col("c").alias("feed_close"), "payload_id")
    )

    matches = keep_last(
        skew_join(
            bars.select(*_BAR_KEY, "seq", "c"), behind_watermark, _BAR_KEY, "left_semi"
        ),
        _BAR_KEY,
        ["seq"],
    )
    kind = when(col("seq").isNull(), "late").otherwise("revised")
    return (
        behind_watermark.join(
            matches.withColumn("stored_close", finite_or_null("c")), _BAR_KEY, "left"
        )
        .where(~same_price("stored_close", "feed_close").eqNullSafe(True))
        .select(
            *_BAR_KEY, kind.alias("kind"), "stored_close", "feed_close", "payload_id"
        )
    )


def bar_revision_history(payloads: DataFrame) -> DataFrame:
    """Return every received version of each bar with its validity interval (SCD Type 2)."""
    candles = keep_last(
        decode_candles(validate_payloads(payloads)), [*_BAR_KEY, "payload_id"], ["pos"]
    )
    # A stuck feed can redeliver one bar indefinitely, so even a single bar's deliveries are segmented.
    deliveries = SegmentedSeries(
        materialize(candles), _BAR_KEY, ["payload_id"], reach=1
    )
    values = struct(*OHLCV)
    compared = deliveries.rows.withColumn(
        "opens", ~values.eqNullSafe(lag(values).over(deliveries.window))
    )
    changes = deliveries.with_earlier_sum(
        compared, earlier=col("opens").cast("int")
    ).where("opens")
    version = (col("earlier") + 1).cast("int").alias("version")
    versions = materialize(
        changes.select(
            *_BAR_KEY, version, *OHLCV, col("fetched_at").alias("valid_from")
        )
    )

    next_versions = versions.where(col("version") > 1).select(
        *_BAR_KEY,
        (col("version") - 1).alias("version"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(next_versions, [*_BAR_KEY, "version"], "left")


def signals_changed_by_update(
    bars: DataFrame, payloads: DataFrame, rule: Crossover = DEFAULT_RULE
) -> DataFrame:
    """Return stored bars whose moving averages or direction would change after upserting the payloads' candles."""
    candles = filter_priced_bars(decode_candles(validate_payloads(payloads))).select(
        *_BAR_KEY, "payload_id", "pos", "c"
    )
    candles = materialize(get_latest_candles(candles).select(*_BAR_KEY, "c"))

    # Rows before a symbol's first incoming candle are unaffected, and only `reach` of them are needed as lookback.
    first_changes = candles.groupBy("symbol").agg(F.min("ts").alias("first_change"))
    stored = skew_join(clean_series(bars), first_changes, ["symbol"])
    is_unaffected = col("ts") < col("first_change")
    lookback = get_latest_rows(
        stored.where(is_unaffected), rule.reach, order=["ts"]
    ).drop("recency")
    old_bars = materialize(
        lookback.unionByName(stored.where(~is_unaffected)).drop("first_change")
    )
    new_bars = old_bars.join(candles, _BAR_KEY, "left_anti").unionByName(candles)

    snapshots = old_bars.withColumn("is_new", lit(False)).unionByName(
        new_bars.withColumn("is_new", lit(True))
    )
    series = SegmentedSeries(snapshots, ["symbol", "is_new"], ["ts"], rule.reach)
    signal_columns = ("sma_s", "sma_l", "direction")
    signal = struct(*signal_columns)
    return (
        series.finish(with_signals(series.rows, series.window, rule))
        .groupBy(*_BAR_KEY)
        .agg(
            min_by(signal, "is_new").alias("old"), max_by(signal, "is_new").alias("new")
        )
        .where(col("old") != col("new"))
        .select(
            *_BAR_KEY,
            *[
                col(version)[name].alias(f"{version}_{name}")
                for name in signal_columns
                for version in ("old", "new")
            ],
        )
    )
