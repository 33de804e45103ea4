"""Exponential moving average (EMA) crossovers. Each value depends on the entire preceding series."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from candlewake.operators.recurrences import run_recurrence
from candlewake.operators.segments import SegmentedSeries
from candlewake.operators.series import clean_series
from candlewake.operators.signals import (
    DEFAULT_RULE,
    Crossover,
    crossed_down,
    crossed_up,
    label_direction,
)

# EMAs that differ by at most this fraction of the long EMA count as equal, so rounding cannot trigger a signal.
LEVEL_TOLERANCE = 1e-9


def ema_crossover_signals(bars: DataFrame, rule: Crossover = DEFAULT_RULE) -> DataFrame:
    """Return the cleaned series with `ema_s`, `ema_l` and `direction`. Both EMAs are seeded with the first close."""
    series = SegmentedSeries(clean_series(bars), ["symbol"], ["ts"])
    emas = run_recurrence(series, series.rows, _ExponentialMeans(rule.lengths))
    side = col("side")
    previous_side = col("previous_side")
    direction = label_direction(
        crossed_up(side, previous_side), crossed_down(side, previous_side)
    )
    return emas.select(
        "symbol", "ts", "c", "ema_s", "ema_l", direction.alias("direction")
    )


@dataclass(frozen=True)
class _ExponentialMeans:
    """Recurrence whose state is the short and long EMA.

    The recurrence is linear, so seeding a segment with a value other than its first close shifts its
    final EMA by that difference, decayed once per row.
    """

    spans: tuple[int, int]
    output_schema = "symbol string, ts timestamp_ntz, c double, ema_s double, ema_l double, side int, previous_side int"

    def summarize(self, segment: pa.Table) -> list:
        closes = segment["c"].to_numpy()
        return [closes[0], self._averages(None, closes)[:, -1].tolist(), len(closes)]

    def advance(self, state: list[float] | None, summary: list) -> list[float]:
        first_close, local_end_state, num_rows = summary
        if state is None:
            return local_end_state
        decay = (1 - 2 / (np.array(self.spans) + 1)) ** num_rows
        return ((np.array(state) - first_close) * decay + local_end_state).tolist()

    def replay(
        self, state: list[float] | None, segment: pa.Table, is_last: bool
    ) -> pa.Table:
        short, long = self._averages(state, segment["c"].to_numpy())
        sides = np.where(
            np.abs(short - long) <= LEVEL_TOLERANCE * long, 0, np.sign(short - long)
        ).astype(np.int32)
        passthrough_columns = {name: segment[name] for name in ("symbol", "ts", "c")}
        return pa.table(
            passthrough_columns
            | {
                "ema_s": short[1:],
                "ema_l": long[1:],
                "side": sides[1:],
                "previous_side": sides[:-1],
            }
        )

    def _averages(self, state: list[float] | None, closes: np.ndarray) -> np.ndarray:
        """Return one row per span, containing the seed followed by the EMA after each close."""
        seeds = [closes[0]] * len(self.spans) if state is None else state
        return np.array(
            [
                pd.Series(np.append(seed, closes))
                .ewm(span=span, adjust=False)
                .mean()
                .to_numpy()
                for seed, span in zip(seeds, self.spans, strict=True)
            ]
        )
