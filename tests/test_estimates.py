"""Compare sketch-based approximations with exact results."""

import numpy as np

from candlewake.analytics.estimates import store_cardinality
from candlewake.plans import monitoring
from candlewake.sources.tables import MarketTables
from tests.builders import collect_sorted_rows
from tests.comparison import run_sql


def assert_near_rank(estimate, quantile, values):
    values = np.sort(values)
    min_rank = np.searchsorted(values, estimate) + 1
    max_rank = np.searchsorted(values, estimate, side="right")
    tolerance = 0.001 * len(values) + 1
    assert min_rank <= max_rank, "the estimate must be one of the values"
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_move_quantiles(spark, large_tables):
    query = """
        SELECT date_trunc('month', ts)::DATE,
            if(contains(coalesce(feed_symbol, symbol), ':'), 'crypto', 'stock'), list(ratio)
        FROM (
            SELECT symbol, ts, arg_max(c, seq) / lag(arg_max(c, seq)) OVER (PARTITION BY symbol ORDER BY ts) AS ratio
            FROM bars WHERE ts IS NOT NULL AND isfinite(c) AND c > 0 GROUP BY symbol, ts
        ) LEFT JOIN symbol_aliases USING (symbol)
        WHERE ratio IS NOT NULL GROUP BY ALL ORDER BY 1, 2
    """
    exact = [tuple(row.values()) for row in run_sql(query, large_tables).to_pylist()]
    estimated = collect_sorted_rows(
        monitoring.approx_move_quantiles(spark, large_tables)
    )
    for (month, asset_class, ratios), row in zip(exact, estimated, strict=True):
        assert row[:3] == (month, asset_class, len(ratios))
        for estimate, quantile in zip(row[3:], (0.01, 0.5, 0.99), strict=True):
            assert_near_rank(estimate, quantile, ratios)


def test_feed_delay(spark, large_tables):
    query = """
        SELECT date_trunc('hour', ts), list((epoch_us(received_at) - epoch_us(ts)) / 1e6)
        FROM (SELECT DISTINCT * FROM ticks WHERE ts IS NOT NULL) GROUP BY ALL ORDER BY 1
    """
    exact = [tuple(row.values()) for row in run_sql(query, large_tables).to_pylist()]
    for (hour, delays), row in zip(
        exact,
        collect_sorted_rows(monitoring.approx_feed_delay(spark, large_tables)),
        strict=True,
    ):
        assert row[:3] == (hour, len(delays), sum(delay > 600 for delay in delays))
        for estimate, quantile in zip(row[3:], (0.5, 0.95, 0.99), strict=True):
            assert_near_rank(estimate, quantile, delays)


def test_store_cardinality_is_within_tolerance_and_ignores_duplicates(
    spark, large_tables
):
    query = """
        SELECT period, count(*), count(DISTINCT symbol), count(DISTINCT (symbol, ts))
        FROM (SELECT *, unnest([strftime(ts, '%Y-%m'), strftime(ts, '%Y'), 'all']) AS period FROM bars)
        WHERE ts IS NOT NULL GROUP BY ALL ORDER BY 1
    """
    exact = [tuple(row.values()) for row in run_sql(query, large_tables).to_pylist()]
    estimated = collect_sorted_rows(
        monitoring.approx_store_cardinality(spark, large_tables)
    )
    for exact_row, row in zip(exact, estimated, strict=True):
        assert row[:2] == exact_row[:2]
        assert all(
            abs(a - b) <= max(2, 0.05 * b)
            for a, b in zip(row[2:], exact_row[2:], strict=True)
        )

    bars_df = MarketTables(spark, large_tables).bars
    estimated_with_duplicates = collect_sorted_rows(
        store_cardinality(bars_df.union(bars_df).repartition(7))
    )
    assert estimated_with_duplicates == [
        (period, 2 * count, *estimates) for period, count, *estimates in estimated
    ]
