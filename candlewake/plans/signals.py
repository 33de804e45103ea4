"""Plans for resampling, crossover signals and signal reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlewake.analytics import exponential, intraday, screens
from candlewake.operators import resample, series, signals
from candlewake.sources.tables import MarketTables


def resample_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into five-minute, hourly and daily bars."""
    return resample.resample_ticks(
        MarketTables(spark, data_dir).ticks, ["5", "60", "D"]
    )


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample stored bars to daily, weekly and monthly resolutions."""
    return resample.resample_bars(MarketTables(spark, data_dir).bars, ["D", "W", "M"])


def fill_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill every series onto a common daily calendar to align stocks and crypto."""
    return series.fill_calendar_days(MarketTables(spark, data_dir).bars)


def crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored bars with their 20-row and 50-row moving averages, crossover flags and direction."""
    return series.replace_nan_with_null(
        signals.compute_crossover_signals(MarketTables(spark, data_dir).bars)
    )


def ema_crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20/50 crossover signals using exponential moving averages."""
    return exponential.ema_crossover_signals(MarketTables(spark, data_dir).bars)


def intraday_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20/50 crossover signals on five-minute bars built from ticks."""
    return intraday.intraday_signals(MarketTables(spark, data_dir).ticks)


def recent_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked symbols' Buy and Sell signals in May 2025, each with its previous signal."""
    bars = MarketTables(spark, data_dir).tracked_bars
    return screens.crossovers_between(bars, datetime(2025, 5, 1), datetime(2025, 6, 1))


def near_cross_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 tracked symbols closest to a crossover."""
    return screens.nearest_crosses(MarketTables(spark, data_dir).tracked_bars)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stock and crypto symbols in an uptrend, and those with a crossover, on each day."""
    tables = MarketTables(spark, data_dir)
    return screens.market_breadth(tables.bars, tables.aliases)


def trend_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series into uptrend and downtrend periods, flagging short ones as whipsaws."""
    return screens.trend_periods(MarketTables(spark, data_dir).bars)


def weekly_confirmed_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily crossover and whether the weekly trend confirmed it."""
    return screens.weekly_confirmed_signals(MarketTables(spark, data_dir).bars)


def adjusted_close_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare crossovers on raw and adjusted closes to identify those caused by splits and dividends."""
    return screens.adjusted_close_signals(MarketTables(spark, data_dir).history_rows)


def signal_mode_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars where the publisher's full windows and the SQL view's partial windows give different results."""
    return screens.signal_mode_differences(MarketTables(spark, data_dir).bars)


def crossovers_missed_by_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tracked symbols' crossovers that are never published to the signal table."""
    return screens.crossovers_missed_by_publish(
        MarketTables(spark, data_dir).tracked_bars
    )
