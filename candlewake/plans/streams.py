"""Streaming plans. Each replays its full input in two batches, restarting the query between them."""

from pyspark.sql import DataFrame, SparkSession

from candlewake.functions.symbols import asset_class
from candlewake.plans.workspace import Workspace
from candlewake.sinks.quarantine import Quarantine
from candlewake.streaming.ingest import PriceLog, update_store
from candlewake.streaming.micro_batches import run_available_now
from candlewake.streaming.signals import CurrentSignals, ProvisionalSignals, SignalLog
from candlewake.streaming.trades import FeedSessions, LiveBars


def stream_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all payloads into the bar store and return its bars."""
    workspace = Workspace(spark, data_dir)
    store = workspace.load_store()
    symbols = workspace.tables.watchlist
    quarantine = Quarantine(spark, workspace.path("quarantine"))
    workspace.replay(
        workspace.tables.payloads,
        "payload_id",
        lambda stream: update_store(stream, store, symbols, quarantine),
    )
    return store.bars()


def stream_csv_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crypto CSV files, then the stock CSV files, and return the price table."""
    workspace = Workspace(spark, data_dir)
    prices = PriceLog(spark, workspace.path("prices"))
    for asset_type in ("crypto", "stock"):
        run_available_now(
            prices.follow(
                workspace.restore_csv_store(asset_class("file_path") == asset_type)
            ),
            workspace.path("checkpoint"),
        )
    return prices.read()


def stream_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bars and return their signals, excluding bars that arrived too late."""
    workspace = Workspace(spark, data_dir)
    signal_log = SignalLog(spark, workspace.path("signals"))
    workspace.replay(workspace.tables.bars, "seq", signal_log.follow)
    return signal_log.read()


def stream_publish_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked symbol's current signal after streaming all bars, including late and revised ones."""
    workspace = Workspace(spark, data_dir)
    current_signals = CurrentSignals(spark, workspace.path("signals"))
    workspace.replay(
        workspace.tables.bars,
        "seq",
        lambda stream: current_signals.follow(stream, workspace.tables.watchlist),
    )
    return current_signals.read()


def stream_provisional_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tracked symbol's provisional daily signal, using a day's last trade as the next close."""
    workspace = Workspace(spark, data_dir)
    tables = workspace.tables
    store = workspace.load_store()
    signals = ProvisionalSignals(spark, workspace.path("signals"))
    workspace.replay(
        tables.ticks,
        "tick_id",
        lambda stream: signals.follow(stream, tables.watchlist, tables.aliases, store),
    )
    return signals.read()


def stream_tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades that arrived at most ten minutes late into one-minute bars."""
    workspace = Workspace(spark, data_dir)
    bars = LiveBars(spark, workspace.path("bars"))
    workspace.replay(workspace.tables.ticks, "received_at", bars.follow)
    return bars.read()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trades, starting a new session after a gap of more than 30 minutes."""
    workspace = Workspace(spark, data_dir)
    sessions = FeedSessions(spark, workspace.path("sessions"))
    workspace.replay(workspace.tables.ticks, "tick_id", sessions.follow)
    return sessions.read()
