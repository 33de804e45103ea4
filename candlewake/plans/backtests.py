"""Plans for backtesting crossover signals."""

from pyspark.sql import DataFrame, SparkSession

from candlewake.analytics import backtests, intraday, trailing_stop
from candlewake.sources.tables import MarketTables


def crossover_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair Buy and Sell signals into round-trip trades."""
    return backtests.round_trips(MarketTables(spark, data_dir).bars)


def trailing_stop_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate trades that enter on a Buy signal and exit on a ten percent trailing stop."""
    return trailing_stop.trailing_stop_trades(MarketTables(spark, data_dir).bars)


def strategy_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the crossover strategy with buy-and-hold for each symbol."""
    return backtests.strategy_performance(MarketTables(spark, data_dir).bars)


def window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 13 pairs of window lengths on every symbol."""
    return backtests.window_sweep(MarketTables(spark, data_dir).bars)


def walk_forward_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select window lengths using only the preceding year and evaluate them on the following quarter."""
    return backtests.walk_forward(MarketTables(spark, data_dir).bars)


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns 1, 5, 20 and 60 days after a Buy, a Sell and no signal."""
    return backtests.forward_returns(MarketTables(spark, data_dir).bars)


def portfolio_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily equity curve of an equal-weight portfolio that follows the tracked symbols' signals."""
    return backtests.portfolio_equity_curve(MarketTables(spark, data_dir).tracked_bars)


def signal_fill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each five-minute signal to the next trade to measure fill delay and slippage."""
    return intraday.signal_fills(MarketTables(spark, data_dir).ticks)
