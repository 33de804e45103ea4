import math
from fractions import Fraction

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from candlewake.operators.signals import (
    Crossover,
    compute_crossover_signals,
    compute_latest_signals,
)
from tests.builders import (
    approx_row,
    bars,
    day,
    random_walk,
    collect_sorted_rows,
    make_daily_bars,
)

# (closes, full-window signals, partial-window signals) for 2- and 3-row SMAs. Signals are listed by row number.
CASES = {
    "basic": (
        [10, 10, 10, 13, 16, 10, 4, 4, 10, 16],
        "Buy 4, Sell 7, Buy 9",
        "Buy 4, Sell 7, Buy 9",
    ),
    "warm_up": ([10, 12, 14, 8, 6], "Sell 4", "Buy 3, Sell 4"),
    "missing_close": (
        [10, 10, 10, 13, None, 10, 4, 4, 10, 16],
        "Buy 4, Buy 9",
        "Buy 4, Sell 6, Sell 8, Buy 9",
    ),
    "nan_close": (
        [10, 10, 10, 13, math.nan, 10, 4, 4, 10, 16],
        "Buy 4, Buy 9",
        "Buy 4, Sell 6, Sell 8, Buy 9",
    ),
    "leading_null": ([None, 10, 12, 14], "", "Buy 4"),
    "touch_and_rebound": ([10, 10, 10, 13, 13, 13, 16], "Buy 4, Buy 7", "Buy 4, Buy 7"),
    "too_short": ([10, 12], "", ""),
}


def reference_signals(closes, rule):
    """Return `(sma_s, sma_l, direction)` for each close, computed with exact rational arithmetic."""
    closes = [
        round(Fraction(c), 8) if c is not None and math.isfinite(c) else None
        for c in closes
    ]

    def compute_sma(end, length):
        valid_closes = [c for c in closes[max(0, end - length) : end] if c is not None]
        return (
            sum(valid_closes) / len(valid_closes)
            if len(valid_closes) == length or (rule.partial and valid_closes)
            else None
        )

    results, prev_spread = [], None
    for end in range(1, len(closes) + 1):
        short_sma, long_sma = compute_sma(end, rule.short), compute_sma(end, rule.long)
        spread = None if short_sma is None or long_sma is None else short_sma - long_sma
        has_spreads = spread is not None and prev_spread is not None
        direction = (
            "Buy"
            if has_spreads and spread > 0 >= prev_spread
            else "Sell" if has_spreads and spread < 0 <= prev_spread else "Hold"
        )
        results.append(
            (
                *[
                    None if value is None else float(value)
                    for value in (short_sma, long_sma)
                ],
                direction,
            )
        )
        prev_spread = spread
    return results


def assert_matches_reference(spark, closes_by_symbol, rule):
    signals_df = compute_crossover_signals(
        make_daily_bars(spark, **closes_by_symbol), rule
    )
    actual = [
        row[2:]
        for row in collect_sorted_rows(
            signals_df, "symbol", "ts", "sma_s", "sma_l", "direction"
        )
    ]
    expected = [
        row
        for symbol in sorted(closes_by_symbol)
        for row in reference_signals(closes_by_symbol[symbol], rule)
    ]
    assert actual == [approx_row(row, rel=1e-12) for row in expected]


@pytest.mark.parametrize("partial", [False, True])
def test_crossovers_match_worked_examples(spark, partial):
    bars_df = make_daily_bars(spark, **{name: case[0] for name, case in CASES.items()})
    signals_df = compute_crossover_signals(bars_df, Crossover(2, 3, partial))
    crossovers = collect_sorted_rows(
        signals_df.where("direction <> 'Hold'"), "symbol", "ts", "direction"
    )
    actual = {
        name: ", ".join(
            f"{direction} {ts.day}"
            for symbol, ts, direction in crossovers
            if symbol == name
        )
        for name in CASES
    }
    assert actual == {name: case[1 + partial] for name, case in CASES.items()}


@pytest.mark.parametrize(
    ("partial", "first_flags"), [(False, (False, False)), (True, (None, None))]
)
def test_only_partial_windows_produce_null_flags(spark, partial, first_flags):
    signals_df = compute_crossover_signals(
        make_daily_bars(spark, A=[None, 10]), Crossover(2, 3, partial)
    )
    assert collect_sorted_rows(signals_df, "ts", "buy_signal", "sell_signal") == [
        (day(1), *first_flags),
        (day(2), False, False),
    ]


@pytest.mark.parametrize("partial", [False, True])
def test_flat_prices_never_signal(spark, partial):
    flat_df = make_daily_bars(
        spark, A=[100.1] * 400, B=[0.00000713] * 120, C=[98_765_432.12345678] * 120
    )
    assert (
        compute_crossover_signals(flat_df, Crossover(partial=partial))
        .where("direction <> 'Hold'")
        .isEmpty()
    )


def test_one_tick_move_triggers_signal_at_any_price_level(spark):
    assert_matches_reference(
        spark,
        {"A": [420_999.67] * 60 + [420_999.67000001], "B": [1e-6] * 60 + [0.99e-6]},
        Crossover(),
    )


def test_outlier_has_no_effect_after_leaving_sma_windows(spark):
    closes = random_walk(3, 200)
    assert_matches_reference(
        spark, {"A": [*closes[:30], 1e30, *closes[30:]]}, Crossover()
    )


CLOSES = st.lists(
    st.sampled_from([0.1, 0.2, 0.3, 0.3, 7.77, -1.5, 0.0, None, math.nan, math.inf]),
    max_size=30,
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(
    st.lists(CLOSES, min_size=10, max_size=20),
    st.integers(1, 5),
    st.integers(1, 8),
    st.booleans(),
)
def test_signals_match_exact_arithmetic_reference(
    spark, many_closes, short, long, partial
):
    closes_by_symbol = {f"S{index}": values for index, values in enumerate(many_closes)}
    assert_matches_reference(
        spark,
        closes_by_symbol | {"LONG": random_walk(long, 400)},
        Crossover(short, long, partial),
    )


def test_latest_signal_matches_last_row_of_full_history(spark):
    bars_df = make_daily_bars(
        spark, A=random_walk(1, 500), B=[100.0] * 50 + [101.0], C=[5.0, math.inf]
    )
    columns = ("symbol", "ts", "sma_s", "sma_l", "direction")
    last_rows = {
        row[0]: row
        for row in collect_sorted_rows(compute_crossover_signals(bars_df), *columns)
    }
    latest_df = compute_latest_signals(bars_df)
    assert collect_sorted_rows(latest_df, *columns) == list(last_rows.values())
    assert collect_sorted_rows(latest_df, "symbol", "close", "direction")[1:] == [
        ("B", 101.0, "Buy"),
        ("C", None, "Hold"),
    ]


def test_breaks_timestamp_ties_by_seq_and_drops_null_timestamps(spark):
    bars_df = bars(
        spark, [("A", 2, 4.0), ("A", None, 99.0), ("A", 1, 2.0), ("A", 2, 8.0)]
    )
    assert collect_sorted_rows(
        compute_crossover_signals(bars_df, Crossover(1, 2)), "seq", "sma_l"
    ) == [(0, 3.0), (2, None), (3, 6.0)]


@pytest.mark.parametrize("lengths", [(0, 5), (5, -1)])
def test_window_lengths_must_be_positive(lengths):
    with pytest.raises(ValueError, match="positive"):
        Crossover(*lengths)
