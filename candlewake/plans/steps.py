"""Individual job steps, exposed for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, expr, regexp_extract

from candlewake.functions import times
from candlewake.functions.numbers import parse_number
from candlewake.functions.symbols import escape_path, symbol_from_path_sql
from candlewake.jobs.views import DEFAULT_PREFIX
from candlewake.operators import incremental, series, universe
from candlewake.operators.selection import keep_first, keep_last
from candlewake.operators.series import filter_timestamped_bars, replace_nan_with_null
from candlewake.operators.signals import (
    Crossover,
    compute_crossover_signals,
    compute_latest_signals,
    compute_moving_averages,
)
from candlewake.plans.run_times import UPDATE_TIME
from candlewake.schemas import BAR_COLUMNS
from candlewake.sources import history
from candlewake.sources.payloads import (
    validate_payloads,
    decode_candles,
    get_payload_errors,
)
from candlewake.sources.tables import MarketTables

_PARTIAL_WINDOWS = Crossover(partial=True)


def parse_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's timestamps as the SQL views do: a plain date or datetime, otherwise null."""
    history_df = MarketTables(spark, data_dir).history_rows
    return history_df.select(
        "seq", "date_text", times.parse_plain_time("date_text").alias("ts")
    )


def drop_unparsed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exported rows whose timestamp the SQL views cannot parse."""
    return filter_timestamped_bars(parse_time_formats(spark, data_dir))


def time_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the export's timestamps to UTC, as the CSV reader does."""
    history_df = MarketTables(spark, data_dir).history_rows
    return history_df.select(
        "seq", "date_text", times.parse_utc_time("date_text").alias("ts")
    )


def time_strip_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the time zone from the export's timestamps and keep the wall-clock time, as the backfill does."""
    history_df = MarketTables(spark, data_dir).history_rows
    return history_df.select(
        "seq", "date_text", times.parse_wall_clock("date_text").alias("ts")
    )


def convert_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each trade's timestamp to whole epoch seconds, the feed's format, and back."""
    ticks = MarketTables(spark, data_dir).ticks.select(
        "tick_id", "ts", times.to_epoch_seconds("ts").alias("epoch")
    )
    return ticks.withColumn("whole_second", times.from_epoch_seconds("epoch"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's numeric columns, replacing invalid values with null."""
    numeric_cols = [
        parse_number(source).alias(name)
        for name, source in history.EXPORT_COLUMNS.items()
    ]
    return MarketTables(spark, data_dir).history_rows.select("seq", *numeric_cols)


def project_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every row of the history export onto the bar schema."""
    return history.parse_export_bars(MarketTables(spark, data_dir).history_rows)


def conform_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the rows of every valid history download to the bar schema, regardless of header layout."""
    history_df = history.explode_downloads(
        history.resolve_headers(MarketTables(spark, data_dir).history_frames)
    )
    return history_df.where(col("problem").isNull()).drop("problem")


def symbol_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the symbol from each archived file's path, or null if it is not a series file."""
    relative_path = escape_path(
        regexp_extract("file_path", f"(?s)^{DEFAULT_PREFIX}/(.*)", 1)
    )
    files = MarketTables(spark, data_dir).file_archive.withColumn("file", relative_path)
    return files.select("file_path", expr(symbol_from_path_sql("file")).alias("symbol"))


def restrict_to_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars for the tracked symbols."""
    return replace_nan_with_null(MarketTables(spark, data_dir).tracked_bars)


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each tracked symbol to its feed symbol."""
    tables = MarketTables(spark, data_dir)
    return universe.resolve_aliases(
        universe.distinct_symbols(tables.watchlist), tables.aliases
    ).drop("asset_class")


def classify_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored symbol as stock or crypto."""
    tables = MarketTables(spark, data_dir)
    return universe.resolve_aliases(
        universe.distinct_symbols(tables.bars), tables.aliases
    ).drop("feed_symbol")


def filter_ok_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads that contain candles, with their candle counts."""
    validated_df = validate_payloads(MarketTables(spark, data_dir).payloads.distinct())
    with_candles_df = validated_df.where(col("candles").isNotNull())
    return with_candles_df.select(
        "payload_id", "symbol", array_size("candles").alias("candles")
    )


def quarantine_bad_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that an update would skip, each with its first invalid payload."""
    return get_payload_errors(validate_payloads(MarketTables(spark, data_dir).payloads))


def drop_incomplete_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop stored bars that are missing a timestamp or a close."""
    return replace_nan_with_null(
        series.filter_complete_bars(MarketTables(spark, data_dir).bars)
    )


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored bars by symbol and timestamp, keeping the first version."""
    return replace_nan_with_null(
        keep_first(MarketTables(spark, data_dir).bars, ["symbol", "ts"], ["seq"])
    )


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored bars by symbol and timestamp, keeping the last version."""
    return replace_nan_with_null(
        keep_last(MarketTables(spark, data_dir).bars, ["symbol", "ts"], ["seq"])
    )


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored bar's position in its time-ordered series."""
    return series.sort_by_time(
        MarketTables(spark, data_dir).bars.select("seq", "symbol", "ts")
    )


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored bar for each symbol."""
    return replace_nan_with_null(
        keep_last(
            filter_timestamped_bars(MarketTables(spark, data_dir).bars),
            ["symbol"],
            ["ts", "seq"],
        )
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest stored time, as both a timestamp and epoch seconds."""
    high_water_marks = incremental.get_high_water_marks(
        MarketTables(spark, data_dir).bars
    )
    return high_water_marks.withColumn("last_epoch", times.to_epoch_seconds("last_ts"))


def fetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time range still to be loaded for each tracked symbol."""
    tables = MarketTables(spark, data_dir)
    return incremental.compute_fetch_windows(tables.watchlist, tables.bars, UPDATE_TIME)


def union_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored bars with the feed's candles, without deduplicating."""
    combined_df = incremental.union_bars(
        *_load_stored_and_incoming(MarketTables(spark, data_dir))
    )
    return replace_nan_with_null(combined_df).select(*BAR_COLUMNS, "incoming")


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged series for every symbol with an incoming candle."""
    merged_df = incremental.upsert_bars(
        *_load_stored_and_incoming(MarketTables(spark, data_dir))
    )
    return replace_nan_with_null(merged_df).select(*BAR_COLUMNS)


def sma_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's 20- and 50-row moving averages, or null without a full window of closes."""
    return compute_moving_averages(MarketTables(spark, data_dir).bars).select(
        "seq", "symbol", "ts", "sma_s", "sma_l"
    )


def sma_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's 20- and 50-row moving averages over the available closes, allowing partial windows."""
    sma_df = compute_moving_averages(
        MarketTables(spark, data_dir).bars, _PARTIAL_WINDOWS
    )
    return sma_df.select("seq", "symbol", "ts", "sma_s", "sma_l")


def lag_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous row's moving averages for each bar."""
    return compute_moving_averages(MarketTables(spark, data_dir).bars).select(
        "seq", "symbol", "ts", "prev_sma_s", "prev_sma_l"
    )


def crossover_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's crossover flags over full windows. The flags are never null."""
    signals = compute_crossover_signals(MarketTables(spark, data_dir).bars)
    return signals.select("seq", "symbol", "ts", "buy_signal", "sell_signal")


def crossover_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's crossover flags over partial windows. The flags can be true, false or null."""
    signals = compute_crossover_signals(
        MarketTables(spark, data_dir).bars, _PARTIAL_WINDOWS
    )
    return signals.select("seq", "symbol", "ts", "buy_signal", "sell_signal")


def label_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar as Buy, Sell or Hold."""
    return compute_crossover_signals(MarketTables(spark, data_dir).bars).select(
        "seq", "symbol", "ts", "direction"
    )


def project_signal_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the signal record that a publishing run would write for each stored symbol."""
    signals = compute_latest_signals(MarketTables(spark, data_dir).bars)
    return signals.withColumn("ingested_at", times.time_literal(UPDATE_TIME))


def _load_stored_and_incoming(tables: MarketTables) -> tuple[DataFrame, DataFrame]:
    return tables.bars, decode_candles(validate_payloads(tables.payloads.distinct()))
