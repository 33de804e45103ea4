"""Trades that enter on a Buy signal and exit on a trailing stop. Each entry depends on the previous exit."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from candlewake.functions.numbers import TICKS_PER_UNIT
from candlewake.operators.recurrences import run_recurrence
from candlewake.operators.signals import (
    DEFAULT_RULE,
    Crossover,
    compute_segmented_signals,
)

_TRADES_SCHEMA = pa.schema(
    {
        "symbol": pa.string(),
        "entry_ts": pa.timestamp("us"),
        "entry_close": pa.float64(),
        "peak_close": pa.float64(),
        "exit_ts": pa.timestamp("us"),
        "last_close": pa.float64(),
    }
)


def trailing_stop_trades(
    bars: DataFrame, stop_percent: int = 10, rule: Crossover = DEFAULT_RULE
) -> DataFrame:
    """Return one row per position, exiting on the first close at least `stop_percent` below its peak close.

    Sell signals are ignored, as are Buy signals while a position is open or on its exit row.
    """
    if not 0 < stop_percent < 100:
        raise ValueError(f"stop_percent must lie between 0 and 100, not {stop_percent}")
    series, signals = compute_segmented_signals(bars, rule)
    trades = run_recurrence(
        series,
        signals.select(*series.rows.columns, "buy_signal"),
        _TrailingStop(stop_percent),
    )
    outcome_columns = {
        "exit_close": when(col("exit_ts").isNotNull(), col("last_close")),
        "growth": col("last_close") / col("entry_close"),
    }
    return trades.withColumns(outcome_columns).drop("last_close")


class _Position(NamedTuple):
    entry_ts: int
    entry_close: float
    peak_close: float


class _SegmentSummary(NamedTuple):
    """State transition from the position open at the start of a segment to the one open at its end."""

    if_none: _Position | None
    # Closes in descending order, each with the final state if it is the first to stop out the incoming position.
    if_stopped_at: list[tuple[float, _Position | None]]
    highest_close: float


@dataclass(frozen=True)
class _TrailingStop:
    """Trailing stop recurrence whose state is the open position, if any."""

    percent: int
    output_schema = (
        "symbol string, entry_ts timestamp_ntz, entry_close double, peak_close double, "
        "exit_ts timestamp_ntz, last_close double"
    )

    def is_hit(self, close: np.ndarray | float, peak: np.ndarray | float) -> np.ndarray:
        """Check whether the stop is hit. Compares whole ticks so that a close exactly at the stop price counts."""
        close = np.rint(close * TICKS_PER_UNIT)
        peak = np.rint(peak * TICKS_PER_UNIT)
        return (peak - close) * 100 >= peak * self.percent

    def summarize(self, segment: pa.Table) -> _SegmentSummary:
        """Compute the segment's state transition.

        Regardless of its peak, an incoming position can only exit on a new low or on a stop
        set by a peak within this segment.
        """
        path = _PricePath(segment, self)
        guaranteed_exit_row, _ = path.find_exit(0, peak=0.0)
        running_min = np.minimum.accumulate(path.closes[:guaranteed_exit_row])
        candidate_exits = [
            (running_min[row], row)
            for row in np.flatnonzero(np.diff(running_min, prepend=np.inf))
        ]
        if guaranteed_exit_row is not None:
            candidate_exits.append((-np.inf, guaranteed_exit_row))

        outcomes = []
        for close, row in candidate_exits:
            outcome = path.final_position(after=row)
            if outcomes and outcomes[-1][1] == outcome:
                outcomes.pop()
            outcomes.append((close, outcome))
        return _SegmentSummary(
            path.final_position(after=-1), outcomes, path.closes.max()
        )

    def advance(self, state: Sequence | None, summary: Sequence) -> Sequence | None:
        if_none, if_stopped_at, highest_close = summary
        if state is None:
            return if_none
        position = _Position(*state)
        for close, outcome in if_stopped_at:
            if self.is_hit(close, position.peak_close):
                return outcome
        return position._replace(peak_close=max(position.peak_close, highest_close))

    def replay(
        self, state: Sequence | None, segment: pa.Table, is_last: bool
    ) -> pa.Table:
        path = _PricePath(segment, self)
        symbol, trades = segment["symbol"][0].as_py(), []
        entry_row, position = (
            (-1, _Position(*state)) if state else path.next_entry(after=-1)
        )
        while position:
            exit_row, peak = path.find_exit(entry_row + 1, position.peak_close)
            trade = {"symbol": symbol, **position._asdict(), "peak_close": peak}
            if exit_row is None:
                trades += [trade | {"last_close": path.closes[-1]}] if is_last else []
                break
            trades.append(
                trade
                | {
                    "exit_ts": int(path.times[exit_row]),
                    "last_close": path.closes[exit_row],
                }
            )
            entry_row, position = path.next_entry(after=exit_row)
        return pa.Table.from_pylist(trades, _TRADES_SCHEMA)


class _PricePath:
    """A segment's closes and Buy signals, traversed trade by trade rather than row by row."""

    def __init__(self, segment: pa.Table, stop: _TrailingStop) -> None:
        self.closes = segment["c"].to_numpy()
        self.times = segment["ts"].to_numpy().view(np.int64)
        self._buys = np.flatnonzero(segment["buy_signal"].to_numpy())
        self._stop = stop
        self._final_by_entry: dict[int | None, _Position | None] = {None: None}

    def next_entry(self, after: int) -> tuple[int | None, _Position | None]:
        """Return the row of the first Buy signal following row `after`, and the position it opens."""
        index = np.searchsorted(self._buys, after, side="right")
        if index == len(self._buys):
            return None, None
        row = self._buys[index]
        return row, _Position(int(self.times[row]), self.closes[row], self.closes[row])

    def find_exit(self, start: int, peak: float) -> tuple[int | None, float]:
        """Return the first row at or after `start` that hits the stop, if any, and the peak up to that point."""
        chunk_size = 256
        while start < len(self.closes):
            closes = self.closes[start : start + chunk_size]
            peaks = np.maximum(np.maximum.accumulate(closes), peak)
            hits = np.flatnonzero(self._stop.is_hit(closes, peaks))
            if hits.size:
                return start + hits[0], peaks[hits[0]]
            start = start + chunk_size
            chunk_size = chunk_size * 2
            peak = peaks[-1]
        return None, peak

    def final_position(self, after: int) -> _Position | None:
        """Return the position open at the end of the segment, starting with no position following row `after`."""
        entry_row, position = self.next_entry(after)
        visited = []
        while entry_row not in self._final_by_entry:
            exit_row, peak = self.find_exit(entry_row + 1, position.peak_close)
            if exit_row is None:
                self._final_by_entry[entry_row] = position._replace(peak_close=peak)
            else:
                visited.append(entry_row)
                entry_row, position = self.next_entry(exit_row)
        self._final_by_entry.update(
            dict.fromkeys(visited, self._final_by_entry[entry_row])
        )
        return self._final_by_entry[entry_row]
