"""Plans for monitoring store data quality and feed health."""

from pyspark.sql import DataFrame, SparkSession

from candlewake.analytics import duplicates, estimates, feed_health, store_health
from candlewake.plans.run_times import BACKFILL_TIME
from candlewake.sources.tables import MarketTables


def store_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that fail each data quality check, by symbol."""
    return store_health.audit_store(MarketTables(spark, data_dir).bars)


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which symbols can produce a current signal and why the others cannot."""
    tables = MarketTables(spark, data_dir)
    return store_health.watchlist_coverage(tables.watchlist, tables.bars, BACKFILL_TIME)


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days, which row-based moving averages silently span."""
    tables = MarketTables(spark, data_dir)
    return store_health.calendar_gaps(tables.bars, tables.aliases)


def double_stamped_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days stored twice because two sources use different timestamps for the same daily bar."""
    return store_health.days_with_multiple_timestamps(
        MarketTables(spark, data_dir).bars
    )


def reconcile_history_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with mismatches between the history export and the store."""
    tables = MarketTables(spark, data_dir)
    return store_health.reconcile_with_history(tables.bars, tables.history_rows)


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stock splits and bad prints that cause false crossovers."""
    return store_health.price_jumps(MarketTables(spark, data_dir).bars)


def clipped_return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily return outliers by iterating five-sigma clipping until convergence."""
    return store_health.clipped_return_outliers(MarketTables(spark, data_dir).bars)


def same_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate series, where one instrument is stored under multiple symbols."""
    return duplicates.find_duplicate_series_groups(MarketTables(spark, data_dir).bars)


def feed_health_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed, empty and usable responses per update run for the stock and crypto endpoints."""
    tables = MarketTables(spark, data_dir)
    return feed_health.feed_health_by_run(tables.payloads, tables.aliases)


def bars_lost_behind_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late and corrected bars that an incremental load from the high-water mark would miss."""
    tables = MarketTables(spark, data_dir)
    return feed_health.bars_behind_watermark(tables.bars, tables.payloads)


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each bar received from the feed, for point-in-time analysis."""
    return feed_health.bar_revision_history(MarketTables(spark, data_dir).payloads)


def signals_changed_by_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical moving averages and signals restated by late and corrected bars."""
    tables = MarketTables(spark, data_dir)
    return feed_health.signals_changed_by_update(tables.bars, tables.payloads)


def approx_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bar-to-bar return quantiles by month and asset class, for setting alert thresholds."""
    tables = MarketTables(spark, data_dir)
    return estimates.return_quantiles(tables.bars, tables.aliases)


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tick arrival latency by hour, for choosing the allowed lateness of streaming bars."""
    return estimates.feed_delay(MarketTables(spark, data_dir).ticks)


def approx_store_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the store's distinct symbol and bar counts per month, per year and overall."""
    return estimates.store_cardinality(MarketTables(spark, data_dir).bars)


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that account for at least 0.5 percent of a day's trades."""
    return estimates.busiest_symbols(MarketTables(spark, data_dir).ticks)
