"""Plans for forecasts, symbol profiles and anomaly scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlewake.analytics.peers import correlated_peers
from candlewake.learning import anomalies, forecasts, profiles
from candlewake.sources.tables import MarketTables

# Models train on data available before this date. The plans return later predictions whose outcomes are known.
TRAINING_CUTOFF = date(2025, 1, 1)


def learn_upcoming_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability of a crossover within the next five bars, and the actual outcome."""
    predictions = forecasts.forecast_upcoming_cross(
        MarketTables(spark, data_dir).bars, TRAINING_CUTOFF
    )
    return predictions.dropna(subset="crossed")


def learn_signal_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that the price moves in a signal's direction over 20 bars, and the actual outcome."""
    predictions = forecasts.forecast_signal_success(
        MarketTables(spark, data_dir).bars, TRAINING_CUTOFF
    )
    return predictions.dropna(subset="succeeded")


def learn_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and realized volatility of each symbol's next 20 daily returns."""
    predictions = forecasts.forecast_volatility(
        MarketTables(spark, data_dir).bars, TRAINING_CUTOFF
    )
    return predictions.dropna(subset="actual")


def learn_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's market beta from daily returns."""
    return profiles.market_betas(MarketTables(spark, data_dir).bars)


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into five clusters by volatility, trend and crossover rate."""
    return profiles.cluster_symbols(MarketTables(spark, data_dir).bars)


def learn_bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all timestamped bars by anomaly score."""
    return anomalies.rank_anomalies(MarketTables(spark, data_dir).bars)


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five most correlated peers from January to May 2025."""
    return correlated_peers(
        MarketTables(spark, data_dir).bars, date(2025, 1, 1), date(2025, 5, 31)
    )
