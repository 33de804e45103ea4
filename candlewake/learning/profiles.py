"""Symbol-level models: market betas and clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    median,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    when,
)

from candlewake.operators.joins import skew_join
from candlewake.operators.medians import compute_exact_medians
from candlewake.operators.series import compute_daily_returns, log_return
from candlewake.operators.signals import (
    DEFAULT_RULE,
    HOLD,
    Crossover,
    compute_daily_signals,
)
from candlewake.session import materialize


def market_betas(
    bars: DataFrame, max_abs_return: float = 0.5, min_returns: int = 60
) -> DataFrame:
    """Fit a least-squares regression of each symbol's daily returns on the market return.

    The market return is the exact median across all symbols. Returns exceeding `max_abs_return` are dropped
    as bad prints. All regressions run as one aggregation, so a symbol's rows need not share a partition.
    """
    returns = materialize(
        compute_daily_returns(bars).where(F.abs("log_return") <= max_abs_return)
    )
    daily_medians = compute_exact_medians(returns, ["bar_date"], "log_return")
    symbol_return = col("log_return")
    market_return = col("median")
    return (
        skew_join(returns, materialize(daily_medians), ["bar_date"])
        .groupBy("symbol")
        .agg(
            count("*").alias("cases"),
            regr_intercept(symbol_return, market_return).alias("alpha"),
            regr_slope(symbol_return, market_return).alias("beta"),
            when(
                F.min(symbol_return) < F.max(symbol_return),
                regr_r2(symbol_return, market_return),
            ).alias("r2"),
            (F.min(market_return) < F.max(market_return)).alias("market_varies"),
        )
        .where((col("cases") >= min_returns) & col("market_varies"))
        .drop("market_varies")
    )


def symbol_features(
    bars: DataFrame, min_days: int = 100, rule: Crossover = DEFAULT_RULE
) -> DataFrame:
    """Compute each symbol's median absolute daily return, fraction of days in an uptrend and crossover rate."""
    return (
        compute_daily_signals(bars, rule)
        .withColumn("move", F.abs(log_return()))
        .where(col("previous_side").isNotNull())
        .groupBy("symbol")
        .agg(
            median("move").alias("typical_move"),
            avg((col("side") > 0).cast("int")).alias("up_share"),
            avg((col("direction") != HOLD).cast("int")).alias("cross_rate"),
            (count("*") + rule.reach).alias("days"),
        )
        .where(col("days") >= min_days)
        .drop("days")
    )


def cluster_symbols(
    bars: DataFrame, num_clusters: int = 5, max_attempts: int = 5
) -> DataFrame:
    """Return `symbol_features` with a `cluster` assigned by k-means on the standardized features.

    A fit that explains less than half of the variance is likely a local optimum, and is retried with a new seed.
    """
    features = materialize(symbol_features(bars))
    feature_cols = features.drop("symbol").columns
    distinct_points = features.select(*feature_cols).distinct().limit(num_clusters + 1)
    if distinct_points.count() <= num_clusters:
        assignments = distinct_points.withColumn(
            "cluster", row_number().over(Window.orderBy(*feature_cols)) - 1
        )
        return features.join(assignments, feature_cols).select(
            *features.columns, "cluster"
        )

    assembled = VectorAssembler(inputCols=feature_cols, outputCol="traits").transform(
        features
    )
    scaled = (
        StandardScaler(inputCol="traits", outputCol="features", withMean=True)
        .fit(assembled)
        .transform(assembled)
    )
    total_sum_of_squares = (features.count() - 1) * len(feature_cols)
    models = []
    for seed in range(max_attempts):
        models.append(
            KMeans(k=num_clusters, seed=seed, tol=1e-2, predictionCol="cluster").fit(
                scaled
            )
        )
        if models[-1].summary.trainingCost <= total_sum_of_squares / 2:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*features.columns, "cluster")
