"""Forecasts for daily series, trained on data available before a cutoff and scored from the cutoff onward.

Each result includes the actual outcome alongside the forecast, or null if it is not yet known.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asinh,
    bool_or,
    col,
    collect_list,
    count,
    get,
    greatest,
    lag,
    lead,
    lit,
    log,
    sort_array,
    tanh,
    try_divide,
    zeroifnull,
)

from candlewake.functions.numbers import clip
from candlewake.learning.cases import LabeledDataset
from candlewake.operators.means import TrailingSum, with_trailing_sums
from candlewake.operators.series import daily_window, get_daily_closes, log_return
from candlewake.operators.signals import (
    DEFAULT_RULE,
    HOLD,
    Crossover,
    compute_daily_signals,
)

# Daily returns are clipped to this magnitude so that one bad print or stock split cannot dominate the features.
_MAX_ABS_RETURN = 0.15

# Added to the mean absolute return to avoid division by zero when prices are flat.
_MIN_ABS_RETURN = 1e-4


def forecast_upcoming_cross(
    bars: DataFrame, cutoff: date, horizon: int = 5, rule: Crossover = DEFAULT_RULE
) -> DataFrame:
    """Predict each day's `probability` of a Buy or Sell within the next `horizon` bars. The label is `crossed`.

    The closes about to drop out of each window are already known. The features therefore use the projected
    spread between the moving averages at a constant price, normalized by the symbol's mean absolute return.
    """
    steps = sorted(
        {min(step, *rule.lengths) for step in (1, (horizon + 1) // 2, horizon)}
    )

    def project_spread(step: int) -> Column:
        short_ma, long_ma = (
            (TrailingSum(n - step).total() / col("c") + step) / n for n in rule.lengths
        )
        scale = col("usual_move") * step**1.5 / min(rule.lengths)
        return col("side") * (short_ma - long_ma) / scale

    crossed = bool_or(col("direction") != HOLD).over(
        daily_window().rowsBetween(1, horizon)
    )
    days = _with_abs_returns(compute_daily_signals(bars, rule))
    days = days.withColumns(
        {
            "usual_move": _rolling_mean_abs_return(rule.reach) + _MIN_ABS_RETURN,
            "crossed": crossed,
        }
    )
    days = with_trailing_sums(
        days,
        daily_window(),
        [length - step for length in rule.lengths for step in steps],
    )
    spreads = [project_spread(step) for step in steps]
    features = [
        *[tanh(spread / 2) for spread in spreads],
        asinh(array_min(array(*spreads))),
        (col("side") == 0).cast("double"),
        (col("move") == 0).cast("double"),
    ]
    dataset = LabeledDataset(
        days, col("previous_side").isNotNull(), features, "crossed", horizon
    )
    return dataset.classify(cutoff, shrinkage=1e-3)


def forecast_signal_success(
    bars: DataFrame, cutoff: date, horizon: int = 20, rule: Crossover = DEFAULT_RULE
) -> DataFrame:
    """Predict the `probability` that the price moves in the direction of each Buy or Sell over `horizon` bars.

    The label is `succeeded`. It is nearly random, so the model is strongly regularized towards the base rate.
    """
    side = col("side")
    mean_abs_return = _rolling_mean_abs_return(rule.reach) + _MIN_ABS_RETURN
    momentum = [
        tanh(side * log_return(length) / mean_abs_return / length)
        for length in (1, *rule.lengths)
    ]
    succeeded = side * (lead("c", horizon).over(daily_window()) - col("c")) > 0
    days = _with_abs_returns(compute_daily_signals(bars, rule)).withColumn(
        "succeeded", succeeded
    )
    is_signal = col("direction") != HOLD
    dataset = LabeledDataset(
        days,
        is_signal,
        [*momentum, log(mean_abs_return)],
        "succeeded",
        horizon,
        shown=["direction"],
    )
    return dataset.classify(cutoff, shrinkage=0.5)


def forecast_volatility(
    bars: DataFrame, cutoff: date, horizon: int = 20, history: int = 50
) -> DataFrame:
    """Return the `actual` and `predicted` median absolute return over the next `horizon` bars.

    Only days with at least `history` returns to date are included.
    """
    future_abs_returns = sort_array(
        collect_list(F.abs("log_return")).over(daily_window().rowsBetween(1, horizon))
    )
    median = (get("coming", (horizon - 1) // 2) + get("coming", horizon // 2)) / 2
    days = (
        _with_abs_returns(get_daily_closes(bars))
        .withColumn("coming", future_abs_returns)
        .withColumn("actual", median)
    )
    rolling_means = [
        _rolling_mean_abs_return(length)
        for length in sorted({min(length, history) for length in (5, 20, history)})
    ]
    dataset = LabeledDataset(
        days,
        col("moves") >= history,
        [*rolling_means, try_divide("moved", "moves")],
        "actual",
        horizon,
    )
    return dataset.regress(cutoff).withColumn(
        "predicted", greatest("predicted", lit(0.0))
    )


def _with_abs_returns(days: DataFrame) -> DataFrame:
    """Add `log_return` and its clipped absolute value `move`, with running sum `moved` and running count `moves`."""
    cumulative_window = daily_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        days.withColumn("log_return", log_return())
        .withColumn("move", F.abs(clip("log_return", _MAX_ABS_RETURN)))
        .withColumns(
            {
                "moved": zeroifnull(F.sum("move").over(cumulative_window)),
                "moves": count("move").over(cumulative_window),
            }
        )
    )


def _rolling_mean_abs_return(length: int) -> Column:
    return (col("moved") - lag("moved", length).over(daily_window())) / length
