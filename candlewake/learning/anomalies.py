"""Rank stored bars by anomaly score.

The model is a histogram-based outlier score (Goldstein and Dengel, 2012). Each bar has a few features
that are independent of its price level. One histogram per feature is fitted across all symbols, and
a bar's score combines the surprisal of its features. Fitting is a single aggregation.
"""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    desc,
    greatest,
    last,
    least,
    lit,
    log,
    log1p,
    rint,
    sqrt,
    struct,
    when,
)

from candlewake.functions.numbers import clip, finite_or_null, is_price
from candlewake.operators.ranking import add_global_row_number
from candlewake.operators.segments import SegmentedSeries
from candlewake.operators.series import filter_timestamped_bars
from candlewake.session import Scratch, materialize

FEATURES = ("close_move", "open_gap", "range", "outside_range", "volume")

# Per feature, each bin's surprisal in nats relative to the most frequent bin. The last bin is for missing values.
Histograms = dict[str, list[float]]

_CONTEXT_BARS = 20
_BINS_EACH_SIDE = 16
_MISSING_BIN = 2 * _BINS_EACH_SIDE + 1


def rank_anomalies(bars: DataFrame) -> DataFrame:
    """Score and rank every timestamped bar.

    `reason` is the feature with the highest surprisal, and `place` is the rank by descending `score`.
    """
    binned = materialize(bin_features(bars))
    scored = score_bars(binned, fit_histograms(binned))
    return add_global_row_number(
        scored, [desc("score"), "seq"], "place", Scratch(bars.sparkSession)
    )[0]


def bin_features(bars: DataFrame) -> DataFrame:
    """Return `seq, symbol, ts, c` and each feature's bin index. Bin width grows with distance from zero."""
    series = SegmentedSeries(
        filter_timestamped_bars(bars), ["symbol"], ["ts", "seq"], reach=_CONTEXT_BARS
    )
    log_columns = {
        f"log_{name}": when(is_price(name), log(name)) for name in ("o", "h", "l", "c")
    }
    log_columns["log_v"] = when(finite_or_null("v") >= 0, log1p("v"))
    features = series.finish(
        series.rows.withColumns(log_columns).withColumns(
            _feature_columns(series.window)
        )
    )

    def bucketize(feature: str) -> Column:
        bin_index = clip(rint(2 * asinh(feature)), _BINS_EACH_SIDE) + _BINS_EACH_SIDE
        return coalesce(bin_index.cast("int"), lit(_MISSING_BIN)).alias(feature)

    return features.select(
        "seq", "symbol", "ts", finite_or_null("c").alias("c"), *map(bucketize, FEATURES)
    )


def _feature_columns(window: WindowSpec) -> dict[str, Column]:
    """Build the feature expressions, normalizing price features by the average range of the preceding bars."""
    lookback = window.rowsBetween(-_CONTEXT_BARS, -1)
    open_, high, low, close, volume = (
        col(f"log_{name}") for name in ("o", "h", "l", "c", "v")
    )
    avg_range = (
        coalesce(avg(F.abs(clip(high - low, 0.2))).over(lookback), lit(0.02)) + 1e-3
    )
    previous_close = coalesce(
        last(close, ignorenulls=True).over(lookback), open_, close
    )
    range_violation = greatest(
        greatest(open_, close) - high, low - least(open_, close), lit(0.0)
    )
    return {
        "close_move": (close - previous_close) / avg_range,
        "open_gap": (open_ - previous_close) / avg_range,
        "range": (high - low) / avg_range,
        "outside_range": range_violation / avg_range,
        "volume": volume - coalesce(avg(volume).over(lookback), volume),
    }


def fit_histograms(binned: DataFrame) -> Histograms:
    """Compute each bin's surprisal. The model size is independent of the number of bars.

    Missing and invalid values are excluded from fitting, so they are never treated as normal.
    """
    observed = binned.unpivot([], list(FEATURES), "trait", "bin").where(
        col("bin") != _MISSING_BIN
    )
    counts_df = observed.groupBy("trait", "bin").count()
    counts = defaultdict(lambda: [1] * (_MISSING_BIN + 1))
    for feature, bin_index, count in counts_df.collect():
        counts[feature][bin_index] += count
    return {
        feature: [math.log(max(counts[feature]) / count) for count in counts[feature]]
        for feature in FEATURES
    }


def score_bars(binned: DataFrame, histograms: Histograms) -> DataFrame:
    """Replace the bin columns with `score` and `reason`.

    The score is the L2 norm of the surprisals, so one invalid feature outweighs a real price move
    that affects several features.
    """
    surprisals = {
        feature: lit(histograms[feature])[col(feature)] for feature in FEATURES
    }
    feature_scores = [
        struct(col(feature).alias("surprise"), lit(feature).alias("trait"))
        for feature in FEATURES
    ]
    score = sqrt(sum(col(feature) * col(feature) for feature in FEATURES))
    output_columns = {"score": score, "reason": greatest(*feature_scores)["trait"]}
    return binned.withColumns(surprisals).withColumns(output_columns).drop(*FEATURES)
