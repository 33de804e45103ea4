"""Tests for screens, backtests and health reports on series small enough to verify by hand."""

import math

from candlewake import schemas
from candlewake.analytics import backtests, feed_health, intraday, screens, store_health
from candlewake.operators.segments import SEGMENT_ROWS_SETTING
from candlewake.operators.signals import Crossover
from tests.builders import (
    approx_row,
    bars,
    make_candle_payload,
    day,
    create_df,
    minute,
    payloads,
    collect_sorted_rows,
    make_daily_bars,
    ticks,
    watchlist,
)

RULE = Crossover(2, 3)
# The SMAs are equal on day 3, then signal Buy on day 4, Sell on day 7 and Buy on day 9.
OSCILLATING_CLOSES = [10.0, 10.0, 10.0, 13.0, 16.0, 10.0, 4.0, 4.0, 10.0, 16.0]


def test_round_trips_and_trend_periods_span_segment_boundaries(spark, configure):
    configure(SEGMENT_ROWS_SETTING, 3)
    bars_df = make_daily_bars(spark, A=OSCILLATING_CLOSES)
    assert collect_sorted_rows(backtests.round_trips(bars_df, RULE).drop("symbol")) == [
        (day(4), 13.0, day(7), 4.0, 3, 4 / 13, 4 / 13),
        (day(9), 10.0, None, None, 1, 1.6, 1.0),
    ]
    assert collect_sorted_rows(
        screens.trend_periods(bars_df, RULE, whipsaw_bars=2),
        "start_ts",
        "trend",
        "bar_count",
        "whipsaw",
    ) == [
        (day(3), "level", 1, False),
        (day(4), "up", 2, True),
        (day(6), "level", 1, False),
        (day(7), "down", 2, True),
        (day(9), "up", 2, False),
    ]
    crossovers_df = screens.crossovers_between(bars_df, day(7), day(9), RULE)
    assert collect_sorted_rows(
        crossovers_df, "ts", "direction", "prev_ts", "bars_since"
    ) == [(day(7), "Sell", day(4), 3)]


def test_equity_compounds_only_while_position_is_open(spark):
    (performance,) = collect_sorted_rows(
        backtests.strategy_performance(
            make_daily_bars(spark, A=OSCILLATING_CLOSES), RULE
        )
    )
    assert performance == approx_row(
        ("A", 10, 4, 2, 4 / 13 * 1.6, 1.6, 0.25), rel=1e-12
    )


def test_nearest_crosses_breaks_relative_gap_ties_by_symbol(spark):
    scaled_closes = {
        f"S{step}": [round(c * (1 + step / 100), 8) for c in (117.83, 118.01, 117.94)]
        for step in range(10)
    }
    nearest_df = screens.nearest_crosses(
        make_daily_bars(spark, **scaled_closes, LEVEL=[5.0] * 3, SHORT=[1.0, 2.0]),
        7,
        RULE,
    )
    assert collect_sorted_rows(nearest_df, "place", "symbol", "awaited") == [
        (step + 1, f"S{step}", "Sell") for step in range(7)
    ]
    assert collect_sorted_rows(nearest_df.where("place = 1"), "trigger_close") == [
        approx_row((118.08,), rel=1e-12)
    ]


def test_weekend_crossover_is_superseded_by_monday_bar(spark):
    missed_df = screens.crossovers_missed_by_publish(
        make_daily_bars(spark, A=OSCILLATING_CLOSES), RULE
    )
    assert collect_sorted_rows(missed_df) == [("A", day(7), "Sell", day(9), day(8))]


def test_fill_must_occur_within_one_hour_of_signal_interval(spark):
    def make_trades(symbol, first_id, fill_minute):
        minute_prices = [
            (0, 10.0),
            (5, 10.0),
            (10, 10.0),
            (19.9, 13.0),
            (fill_minute, 26.0),
        ]
        return [
            (tick_id, symbol, offset, price, offset)
            for tick_id, (offset, price) in enumerate(minute_prices, first_id)
        ]

    fills_df = intraday.signal_fills(
        ticks(spark, make_trades("PROMPT", 0, 20) + make_trades("SLOW", 10, 80)),
        rule=RULE,
    )
    assert collect_sorted_rows(
        fills_df, "feed_symbol", "ts", "fill_ts", "fill_ratio"
    ) == [
        ("PROMPT", minute(15), minute(20), 2.0),
        ("SLOW", minute(15), None, None),
    ]


def test_weekends_count_as_gaps_only_for_crypto(spark):
    bars_df = bars(
        spark,
        [
            (symbol, day_number, 1.0)
            for symbol in ("STOCK", "COIN")
            for day_number in (5, 8, 20)
        ],
    )
    gaps_df = store_health.calendar_gaps(
        bars_df, create_df(spark, schemas.ALIASES_SCHEMA, [("COIN", "EX:COIN")])
    )
    assert collect_sorted_rows(gaps_df, "symbol", "missing_days") == [
        ("COIN", 2),
        ("COIN", 11),
        ("STOCK", 9),
    ]


def test_watchlist_coverage_reports_first_matching_status(spark):
    bars_df = make_daily_bars(
        spark,
        READY=[math.nan] + [1.0] * 9,
        BLANK=[1.0] * 6 + [None] + [1.0] * 3,
        OLD=[1.0],
        OTHER=[1.0],
    )
    bars_df = bars_df.union(bars(spark, [("SHORT", 10, 1.0), ("FUTURE", 11, 1.0)]))
    watchlist_df = watchlist(spark, "READY", "BLANK", "OLD", "SHORT", "FUTURE")
    assert dict(
        collect_sorted_rows(
            store_health.watchlist_coverage(watchlist_df, bars_df, day(11), RULE),
            "symbol",
            "status",
        )
    ) == {
        "READY": "ready",
        "BLANK": "blanked",
        "OLD": "stale",
        "SHORT": "too_short",
        "FUTURE": "no_data",
        "OTHER": "untracked",
    }


def test_revision_history_collapses_consecutive_duplicates(spark):
    closes = [1.0] * 400 + [2.0] * 400 + [1.0]
    history_df = feed_health.bar_revision_history(
        payloads(spark, [("A", make_candle_payload((1, close))) for close in closes])
    )
    assert collect_sorted_rows(
        history_df, "version", "c", "valid_from", "valid_to"
    ) == [
        (1, 1.0, day(1), day(401)),
        (2, 2.0, day(401), day(801)),
        (3, 1.0, day(801), None),
    ]


def test_correction_restates_only_rows_within_lookback(spark):
    corrections_df = payloads(
        spark,
        [
            ("A", make_candle_payload((5, 13.0), (11, 99.0))),
            ("B", make_candle_payload((5, 10.0))),
        ],
    )
    changed_df = feed_health.signals_changed_by_update(
        make_daily_bars(spark, A=[10.0] * 10, B=[10.0] * 10), corrections_df, RULE
    )
    assert collect_sorted_rows(
        changed_df, "symbol", "ts", "new_sma_l", "new_direction"
    ) == [
        ("A", day(5), 11.0, "Buy"),
        ("A", day(6), 11.0, "Hold"),
        ("A", day(7), 11.0, "Sell"),
    ]
