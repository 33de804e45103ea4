"""Boundary-case tests for reports, using inputs small enough to verify by hand."""

from datetime import date

from candlewake import schemas
from candlewake.analytics import (
    backtests,
    estimates,
    feed_health,
    intraday,
    screens,
    store_health,
)
from candlewake.operators.series import sort_by_time
from candlewake.operators.signals import compute_moving_averages
from candlewake.sources.history import parse_export_bars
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
)

NAN = float("nan")
# Fifty constant closes followed by a higher one trigger the earliest possible Buy signal, on row 51.
FIRST_BUY_CLOSES = [10.0] * 50 + [20.0]


def make_history_rows(spark, entries):
    """Build a history export DataFrame from `(symbol, date, close, adjusted close)` tuples."""
    rows = [
        (seq, symbol, date_str, "1", "", "x", close, adjusted_close, " 1e3 ")
        for seq, (symbol, date_str, close, adjusted_close) in enumerate(entries)
    ]
    return create_df(spark, schemas.HISTORY_ROWS_SCHEMA, rows)


def aliases(spark):
    return create_df(spark, schemas.ALIASES_SCHEMA, [("COIN", "EX:COIN")])


def test_audit_counts_each_data_quality_issue(spark):
    values = [
        (day(2), 1.0, 2.0, 1.0, 2.0, 0.0),
        (day(1), 1.0, 1.0, 2.0, NAN, -1.0),
        (day(2), None, 2.0, 0.0, 1.0, 1.0),
        (None, 3.0, 2.0, 1.0, 2.0, 1.0),
    ]
    bars_df = create_df(
        spark, schemas.BARS_SCHEMA, [(seq, "A", *row) for seq, row in enumerate(values)]
    )
    assert collect_sorted_rows(store_health.audit_store(bars_df)) == [
        ("A", 4, 1, 1, 1, 1, 2, 1, 1, 1)
    ]


def test_days_with_multiple_timestamps_excludes_intraday_symbols(spark):
    daily_bars = [("A", 1, 5.0), ("A", 1.25, 5.000000001), ("A", 2, 6.0), ("A", 2, 7.0)]
    mixed_frequency_bars = [
        ("B", 1, 1.0),
        ("B", 1.25, 2.0),
        ("B", 1.5, 3.0),
        ("B", 2, 1.0),
    ]
    intraday_bars = [("C", day_number, 1.0) for day_number in (1, 1.25, 1.5)]
    assert collect_sorted_rows(
        store_health.days_with_multiple_timestamps(
            bars(spark, daily_bars + mixed_frequency_bars + intraday_bars)
        )
    ) == [
        ("A", day(1).date(), 2, day(1), day(1.25), 5.0, 5.000000001, True),
        ("B", day(1).date(), 3, day(1), day(1.5), 1.0, 3.0, False),
    ]


def test_reconciliation_uses_local_dates_and_first_exported_row(spark):
    bars_df = bars(spark, [("A", 1, 1.0), ("A", 2, 2.0), ("A", 4, 4.0), ("B", 1, 1.0)])
    closes = [
        ("2024-01-01 23:00:00-05:00", "1.000000001"),
        ("2024-1-2", "2.5"),
        ("2024-01-02", "2"),
        ("2024-01-03", "3"),
    ]
    mismatches_df = store_health.reconcile_with_history(
        bars_df, make_history_rows(spark, [("A", *entry, None) for entry in closes])
    )
    assert collect_sorted_rows(
        mismatches_df, "bar_date", "status", "history_close", "stored_close"
    ) == [
        (day(2).date(), "differs", 2.5, 2.0),
        (day(3).date(), "history_only", 3.0, None),
        (day(4).date(), "store_only", None, 4.0),
    ]


def test_price_jump_thresholds_are_inclusive(spark):
    bars_df = make_daily_bars(
        spark,
        UP=[100.0, 180.0],
        DOWN=[100.0, 55.0],
        NEAR=[100.0, 179.9, 99.0],
        SPIKE=[1.0, 10.0, 1.0],
    )
    assert collect_sorted_rows(
        store_health.price_jumps(bars_df), "symbol", "ratio", "kind"
    ) == [
        ("DOWN", 0.55, "level_shift"),
        ("SPIKE", 0.1, "spike"),
        ("SPIKE", 10.0, "spike"),
        ("UP", 1.8, "level_shift"),
    ]


def test_feed_health_deduplicates_redelivered_responses(spark):
    responses = [
        ("A", "{"),
        ("A", ""),
        ("B", make_candle_payload((1, None))),
        ("B", make_candle_payload((1, 1.0), (1, 2.0))),
        ("COIN", "{}", 2),
    ]
    payloads_df = payloads(spark, responses)
    health_df = feed_health.feed_health_by_run(
        payloads_df.union(payloads_df), aliases(spark)
    )
    assert collect_sorted_rows(health_df) == [
        (1, "stock", 4, 2, 1, 2, 1),
        (2, "crypto", 1, 0, 1, 0, 0),
    ]


def test_late_and_revised_bars_are_reported_only_at_or_before_watermark(spark):
    bars_df = bars(spark, [("A", 1, 1.0), ("A", 3, 3.0)])
    payloads_df = payloads(
        spark,
        [
            ("A", make_candle_payload((1, 9.0))),
            ("A", make_candle_payload((1, 1.0), (2, 2.0), (3, 3.5), (4, 4.0))),
            ("B", make_candle_payload((1, 1.0))),
        ],
    )
    assert collect_sorted_rows(
        feed_health.bars_behind_watermark(bars_df, payloads_df)
    ) == [
        ("A", day(2), "late", None, 2.0, 2),
        ("A", day(3), "revised", 3.0, 3.5, 2),
    ]


def test_busiest_symbols_requires_at_least_half_percent_of_daily_trades(spark):
    symbols = ["BIG"] * 992 + ["EDGE"] * 5 + ["SMALL"] * 3
    ticks_df = ticks(
        spark,
        [(i, symbol, 1, 1.0, 1) for i, symbol in enumerate(symbols)]
        + [(999, "SMALL", 1, 1.0, 1)] * 9,
    )
    assert collect_sorted_rows(
        estimates.busiest_symbols(ticks_df), "feed_symbol", "trades", "day_trades"
    ) == [("BIG", 992, 1000), ("EDGE", 5, 1000)]


def test_breadth_starts_on_row_50_and_signals_on_row_51(spark):
    bars_df = make_daily_bars(
        spark, A=FIRST_BUY_CLOSES, B=[10.0] * 50 + [5.0], COIN=[10.0] * 49 + [20.0]
    )
    assert collect_sorted_rows(screens.market_breadth(bars_df, aliases(spark))) == [
        (day(50).date(), "crypto", 1, 1, 0, 0, 1.0),
        (day(50).date(), "stock", 2, 0, 0, 0, 0.0),
        (day(51).date(), "stock", 2, 1, 1, 1, 0.5),
    ]


def test_weekly_confirmation_uses_only_completed_weeks(spark):
    # Day 350 is the Sunday that ends week 50.
    bars_df = make_daily_bars(
        spark, SUNDAY=[10.0] * 349 + [20.0], MONDAY=[10.0] * 350 + [20.0]
    )
    assert collect_sorted_rows(screens.weekly_confirmed_signals(bars_df)) == [
        ("MONDAY", day(351).date(), "Buy", day(344).date(), 10.0, 10.0, False),
        ("SUNDAY", day(350).date(), "Buy", day(337).date(), 10.0, None, None),
    ]


def test_stock_split_triggers_signal_only_on_raw_closes(spark):
    history_df = make_history_rows(
        spark,
        [
            ("A", str(day(n).date()), "10" if n <= 50 else "5", "5")
            for n in range(1, 53)
        ],
    )
    assert collect_sorted_rows(screens.adjusted_close_signals(history_df)) == [
        ("A", day(51).date(), 5.0, 5.0, "Sell", "Hold")
    ]


def test_signal_modes_differ_during_warm_up_and_after_missing_close(spark):
    bars_df = make_daily_bars(
        spark,
        ROW50=FIRST_BUY_CLOSES[1:],
        ROW51=FIRST_BUY_CLOSES,
        GAP=[10.0, None, *FIRST_BUY_CLOSES[2:]],
    )
    assert collect_sorted_rows(
        screens.signal_mode_differences(bars_df).drop("seq")
    ) == [
        ("GAP", day(51), "Hold", "Buy", "missing_close"),
        ("ROW50", day(50), "Hold", "Buy", "warm_up"),
    ]


def test_five_minute_bar_includes_start_and_excludes_end(spark):
    flat_ticks = [(i, "A", 5 * i + 4.99, 10.0, 0) for i in range(50)]
    ticks_df = ticks(
        spark, [*flat_ticks, (50, "A", 250, 7.0, 0), (51, "A", 250, 20.0, 9999)]
    )
    signals = collect_sorted_rows(intraday.intraday_signals(ticks_df))
    assert signals[-2:] == [
        ("A", minute(245), 10.0, 10.0, 10.0, "Hold"),
        ("A", minute(250), 20.0, 10.5, 10.2, "Buy"),
    ]


def test_window_sweep_values_open_positions_at_last_close(spark):
    sweep_rows = collect_sorted_rows(
        backtests.window_sweep(
            make_daily_bars(spark, A=[*FIRST_BUY_CLOSES, 30.0])
        ).drop("symbol")
    )
    window_pairs = [
        (short, long)
        for short in (5, 10, 20, 50)
        for long in (20, 50, 100, 200)
        if short < long
    ]
    assert sweep_rows == [
        approx_row(
            (short, long, 1, 0, 1.5) if long <= 50 else (short, long, 0, 0, 1.0), 1e-12
        )
        for short, long in window_pairs
    ]


def test_walk_forward_selects_first_window_pair_on_tie(spark):
    # Day 183 is July 1. Every window pair holds a position from the price rise on day 181 onward.
    sufficient_closes = [10.0] * 148 + [20.0, 30.0, 60.0]
    insufficient_closes = [10.0] * 150
    bars_df = bars(
        spark,
        [
            (symbol, 184 - len(closes) + n, c)
            for symbol, closes in (("A", sufficient_closes), ("B", insufficient_closes))
            for n, c in enumerate(closes)
        ],
    )
    assert collect_sorted_rows(backtests.walk_forward(bars_df)) == [
        approx_row(("A", date(2024, 7, 1), 5, 20, 1.5, 2.0, 2.0), 1e-12)
    ]


def test_forward_returns_start_on_row_51_and_interpolate_median(spark):
    rows = collect_sorted_rows(
        backtests.forward_returns(
            make_daily_bars(spark, A=[*FIRST_BUY_CLOSES, 30.0, 30.0, 60.0])
        )
    )
    assert rows == [("Buy", 1, 1, 1.5, 1.5, 1.0), ("Hold", 1, 2, 1.5, 1.5, 0.5)]


def test_portfolio_returns_start_day_after_buy_signal(spark):
    equity_curve = collect_sorted_rows(
        backtests.portfolio_equity_curve(
            make_daily_bars(
                spark, A=[*FIRST_BUY_CLOSES, 40.0, 80.0], B=[*FIRST_BUY_CLOSES, 20.0]
            )
        )
    )
    expected = [
        (day(51).date(), 0, 1.0, 1.0),
        (day(52).date(), 2, 1.5, 1.5),
        (day(53).date(), 1, 2.0, 3.0),
    ]
    assert equity_curve[-3:] == [approx_row(row, 1e-12) for row in expected]


def test_lagged_moving_averages_start_on_rows_21_and_51(spark):
    moving_averages = collect_sorted_rows(
        compute_moving_averages(
            make_daily_bars(spark, A=[float(n) for n in range(1, 52)])
        ),
        "ts",
        "prev_sma_s",
        "prev_sma_l",
    )
    assert [moving_averages[row_number - 1][1:] for row_number in (20, 21, 50, 51)] == [
        (None, None),
        (10.5, None),
        (39.5, None),
        (40.5, 25.5),
    ]


def test_sort_by_time_breaks_ties_by_seq_and_puts_nulls_last(spark):
    bars_df = bars(
        spark,
        [("A", None, 1.0), ("A", 2, 1.0), ("A", 1, 1.0), ("A", 2, 1.0), ("B", 9, 1.0)],
    )
    assert collect_sorted_rows(sort_by_time(bars_df), "seq", "row_no") == [
        (0, 4),
        (1, 2),
        (2, 1),
        (3, 3),
        (4, 1),
    ]


def test_parse_export_bars_uses_raw_close(spark):
    history_df = make_history_rows(
        spark,
        [
            ("A", "2024-01-01T06:00:00+02:00", "2", "1"),
            ("A", "2024-02-30", "1,204.50", "1"),
        ],
    )
    assert collect_sorted_rows(parse_export_bars(history_df), *schemas.BAR_COLUMNS) == [
        ("A", None, 1.0, None, None, None, 1000.0),
        ("A", day(1.25), 1.0, None, None, 2.0, 1000.0),
    ]
