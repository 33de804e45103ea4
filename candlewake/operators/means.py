"""Fixed-point moving averages that can be compared exactly.

Crossover detection depends on whether two averages are equal, so floating-point error causes false signals:
with a plain `avg`, a constant price of 100.1 triggers both buys and sells. Closes are therefore rounded to
eight decimal places and summed as integers. Each rolling sum is the difference of two cumulative sums, so its
cost is independent of the window length.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    rint,
    signum,
    try_divide,
    when,
    zeroifnull,
)

from candlewake.functions.numbers import TICKS_PER_UNIT, finite_or_null

# Whole multiples of this value are summed separately, so an outlier price cannot cause integer overflow.
_LARGE_VALUE_UNIT = float(2**30)


@dataclass(frozen=True)
class TrailingSum:
    """A rolling sum of the finite closes in the last `length` rows. Uses columns added by `with_trailing_sums`.

    The mean is null unless every row has a close. With `partial`, it is null only if no row has one.
    """

    length: int
    partial: bool = False

    def total(self) -> Column:
        return self._total_ticks() / TICKS_PER_UNIT

    def mean(self) -> Column:
        return when(
            self._has_mean(), self._total_ticks() / (self._closes() * TICKS_PER_UNIT)
        )

    def side_of(self, other: "TrailingSum") -> Column:
        """Return 1, 0 or -1 when this mean is above, equal to or below the other."""
        return when(
            self._has_mean() & other._has_mean(), signum(self._scaled_lead(other))
        )

    def relative_lead(self, other: "TrailingSum") -> Column:
        """Return (this mean - other mean) / other mean. It is rounded only once, so equal ratios compare equal."""
        relative_diff = try_divide(
            self._scaled_lead(other), other._total_ticks() * self._closes()
        )
        return when(self._has_mean() & other._has_mean(), relative_diff)

    def _total_ticks(self) -> Column:
        return self._part("units") * TICKS_PER_UNIT + self._part("ticks")

    def _scaled_lead(self, other: "TrailingSum") -> Column:
        """Return the means' difference, cross-multiplied per component so the sign is exact and ties give 0."""
        units, ticks = (
            self._part(part) * other._closes() - other._part(part) * self._closes()
            for part in ("units", "ticks")
        )
        return units * TICKS_PER_UNIT + ticks

    def _has_mean(self) -> Column:
        return self._part("closes") >= (1 if self.partial else self.length)

    def _closes(self) -> Column | int:
        return self._part("closes") if self.partial else self.length

    def _part(self, name: str) -> Column:
        return col(f"_{name}_{self.length}")


def with_trailing_sums(
    df: DataFrame, window: WindowSpec, lengths: Iterable[int], close_col: str = "c"
) -> DataFrame:
    """Add the internal columns required by `TrailingSum(length)` for each of `lengths`."""
    finite_close = finite_or_null(close_col)
    price = zeroifnull(finite_close)
    large_units = rint(price / _LARGE_VALUE_UNIT)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {
        "_closes": count(finite_close),
        "_bulk": F.sum(large_units),
        "_units": F.sum((rint(price) - large_units * _LARGE_VALUE_UNIT).cast("bigint")),
        "_ticks": F.sum(rint((price - rint(price)) * TICKS_PER_UNIT).cast("bigint")),
    }

    def compute_rolling_sum(cumulative_col: str, length: int) -> Column:
        return col(cumulative_col) - lag(cumulative_col, length, 0).over(window)

    sums = {}
    for length in sorted(set(lengths)):
        sums[f"_closes_{length}"] = compute_rolling_sum("_closes", length)
        sums[f"_units_{length}"] = compute_rolling_sum(
            "_bulk", length
        ) * _LARGE_VALUE_UNIT + compute_rolling_sum("_units", length)
        sums[f"_ticks_{length}"] = compute_rolling_sum("_ticks", length)
    cumulative_df = df.withColumns(
        {name: total.over(cumulative_window) for name, total in totals.items()}
    )
    # The sums are never null. Making them non-nullable doubles removes null and overflow checks from the
    # generated comparison code, which would otherwise grow too large for the JIT compiler with many windows.
    zero = lit(0.0)
    return cumulative_df.withColumns(
        {name: coalesce(total, zero) for name, total in sums.items()}
    ).drop(*totals)
