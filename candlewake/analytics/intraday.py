"""Intraday crossover signals on bars aggregated directly from ticks."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lead, lit, struct, when

from candlewake.operators.resample import aggregate_ticks_to_bars
from candlewake.operators.signals import DEFAULT_RULE, HOLD, Crossover, with_signals


def intraday_signals(
    ticks: DataFrame, minutes: int = 5, rule: Crossover = DEFAULT_RULE
) -> DataFrame:
    """Compute a signal for each interval with a trade. Moving averages do not reset overnight or after outages."""
    signals = with_signals(
        aggregate_ticks_to_bars(ticks, str(minutes)), _interval_window(), rule
    )
    return signals.select("feed_symbol", "ts", "c", "sma_s", "sma_l", "direction")


def signal_fills(
    ticks: DataFrame,
    minutes: int = 5,
    rule: Crossover = DEFAULT_RULE,
    fill_timeout: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return each Buy or Sell with the first trade after its interval, if one occurs within `fill_timeout`.

    That trade is the open of the symbol's next bar, so no join back to the ticks is needed.
    """
    next_open = lead(struct(col("first_tick.ts").alias("ts"), "o")).over(
        _interval_window()
    )
    deadline = col("ts") + lit(timedelta(minutes=minutes) + fill_timeout)
    fill = when(col("next_open.ts") < deadline, col("next_open"))
    return (
        with_signals(
            aggregate_ticks_to_bars(ticks, str(minutes)), _interval_window(), rule
        )
        .withColumn("next_open", next_open)
        .where(col("direction") != HOLD)
        .select(
            "feed_symbol",
            "ts",
            "direction",
            "c",
            fill["ts"].alias("fill_ts"),
            fill["o"].alias("fill_price"),
            (fill["o"] / col("c")).alias("fill_ratio"),
        )
    )


def _interval_window() -> WindowSpec:
    """Return a per-symbol window ordered by time. Partition size is bounded by elapsed time, not trade volume."""
    return Window.partitionBy("feed_symbol").orderBy("ts")
