"""Moving-average crossover signals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, desc, lag, when

from candlewake.functions.numbers import finite_or_null
from candlewake.operators.means import TrailingSum, with_trailing_sums
from candlewake.operators.segments import SegmentedSeries
from candlewake.operators.selection import get_latest_rows
from candlewake.operators.series import (
    daily_window,
    clean_series,
    get_daily_closes,
    filter_timestamped_bars,
)
from candlewake.schemas import SIGNAL_COLUMNS

BUY, SELL, HOLD = "Buy", "Sell", "Hold"


@dataclass(frozen=True)
class Crossover:
    """Buy when the short moving average crosses above the long one, and sell when it crosses below.

    Window lengths are in rows, not days. By default, an average requires a close on every row of its
    window, and signal flags are never null. With `partial`, it uses the closes available in the
    window, and flags follow SQL's three-valued logic.
    """

    short: int = 20
    long: int = 50
    partial: bool = False

    def __post_init__(self) -> None:
        if min(self.short, self.long) < 1:
            raise ValueError(
                f"window lengths must be positive, not {self.short} and {self.long}"
            )

    @property
    def lengths(self) -> tuple[int, int]:
        return self.short, self.long

    @property
    def reach(self) -> int:
        """The lookback: the number of preceding rows needed to compute a signal."""
        return max(self.lengths)

    def mean(self, length: int) -> Column:
        return TrailingSum(length, self.partial).mean()

    def side(self) -> Column:
        """Return 1, 0 or -1 when the short SMA is above, equal to or below the long SMA; null if either is null."""
        return TrailingSum(self.short, self.partial).side_of(
            TrailingSum(self.long, self.partial)
        )


DEFAULT_RULE = Crossover()


def crossed_up(side: Column, previous_side: Column) -> Column:
    return (side > 0) & (previous_side <= 0)


def crossed_down(side: Column, previous_side: Column) -> Column:
    return (side < 0) & (previous_side >= 0)


def label_direction(buy: Column, sell: Column) -> Column:
    return when(buy, BUY).when(sell, SELL).otherwise(HOLD)


def with_moving_averages(
    df: DataFrame,
    window: WindowSpec,
    rule: Crossover = DEFAULT_RULE,
    close_col: str = "c",
) -> DataFrame:
    """Add `sma_s`, `sma_l` and `side`, computed over `window`."""
    return with_trailing_sums(df, window, rule.lengths, close_col).select(
        *df.columns,
        rule.mean(rule.short).alias("sma_s"),
        rule.mean(rule.long).alias("sma_l"),
        rule.side().alias("side"),
    )


def with_signals(
    df: DataFrame,
    window: WindowSpec,
    rule: Crossover = DEFAULT_RULE,
    close_col: str = "c",
) -> DataFrame:
    """Add the moving averages, `side`, `previous_side`, buy and sell flags and `direction` over `window`.

    Window partitions must be bounded in size; `compute_crossover_signals` ensures this for any input.
    """
    side = col("side")
    previous_side = col("previous_side")
    buy = crossed_up(side, previous_side)
    sell = crossed_down(side, previous_side)
    if not rule.partial:
        buy = buy.eqNullSafe(True)
        sell = sell.eqNullSafe(True)
    return (
        with_moving_averages(df, window, rule, close_col)
        .withColumn("previous_side", lag(side).over(window))
        .withColumns(
            {
                "buy_signal": buy,
                "sell_signal": sell,
                "direction": label_direction(buy, sell),
            }
        )
    )


def compute_moving_averages(
    bars: DataFrame, rule: Crossover = DEFAULT_RULE
) -> DataFrame:
    """Return timestamped bars with both SMAs and their previous-row values, `prev_sma_s` and `prev_sma_l`."""
    series = SegmentedSeries(
        filter_timestamped_bars(bars), ["symbol"], ["ts", "seq"], rule.reach
    )
    lagged_smas = {
        f"prev_{name}": lag(name).over(series.window) for name in ("sma_s", "sma_l")
    }
    return series.finish(
        with_moving_averages(series.rows, series.window, rule).withColumns(lagged_smas)
    ).drop("side")


def compute_crossover_signals(
    bars: DataFrame,
    rule: Crossover = DEFAULT_RULE,
    order: Sequence[str] = ("ts", "seq"),
    segments: SegmentedSeries | None = None,
) -> DataFrame:
    """Return timestamped bars with their moving averages, signal flags and direction. Other columns pass through.

    If `segments` is given, the bars must already be segmented with an overlap of `rule.reach` rows.
    Their partitioning and order are reused, so they are not segmented or shuffled again.
    """
    series = segments or SegmentedSeries(
        filter_timestamped_bars(bars), ["symbol"], order, rule.reach
    )
    segmented_bars = filter_timestamped_bars(bars) if segments else series.rows
    signals = with_signals(segmented_bars, series.window, rule)
    return series.finish(signals.select(*segmented_bars.columns, *SIGNAL_COLUMNS))


def compute_segmented_signals(
    bars: DataFrame, rule: Crossover = DEFAULT_RULE
) -> tuple[SegmentedSeries, DataFrame]:
    """Compute signals on the cleaned series, keeping the segmentation for downstream running aggregates."""
    series = SegmentedSeries(clean_series(bars), ["symbol"], ["ts"], rule.reach)
    return series, series.own_rows(with_signals(series.rows, series.window, rule))


def compute_daily_signals(bars: DataFrame, rule: Crossover = DEFAULT_RULE) -> DataFrame:
    """Compute signals on daily closes."""
    return with_signals(get_daily_closes(bars), daily_window(), rule)


def compute_latest_signals(
    bars: DataFrame,
    rule: Crossover = DEFAULT_RULE,
    order: Sequence[str] = ("ts", "seq"),
) -> DataFrame:
    """Return each symbol's latest bar with its signal. Only the rows needed to compute it are shuffled."""
    recent_bars = get_latest_rows(
        filter_timestamped_bars(bars), rule.reach + 1, order=order
    )
    chronological_window = Window.partitionBy("symbol").orderBy(desc("recency"))
    latest_signals = with_signals(recent_bars, chronological_window, rule).where(
        col("recency") == 1
    )
    return as_signal_records(latest_signals)


def as_signal_records(signals: DataFrame) -> DataFrame:
    """Select the columns of the published signal schema."""
    return signals.select(
        "symbol", "ts", finite_or_null("c").alias("close"), *SIGNAL_COLUMNS
    )
