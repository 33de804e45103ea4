from datetime import date

import numpy as np
import pytest

from candlewake import schemas
from candlewake.analytics import duplicates, peers
from candlewake.analytics.peers import correlated_peers, nearest_peers, return_vectors
from candlewake.session import materialize
from candlewake.sources.tables import MarketTables
from tests.builders import (
    day,
    create_df,
    random_walk,
    collect_sorted_rows,
    make_daily_bars,
)


def make_instrument_bars(spark, bars_by_symbol):
    """Build bars from `{symbol: [(instrument, day number)]}`. Equal pairs produce identical bars."""
    entries = [
        (symbol, *entry) for symbol, pairs in bars_by_symbol.items() for entry in pairs
    ]
    rows = [
        (seq, symbol, day(n), 1.0, 2.0, 0.5, 1.0, float(instrument))
        for seq, (symbol, instrument, n) in enumerate(entries)
    ]
    return create_df(spark, schemas.BARS_SCHEMA, rows)


def instrument_day_range(instrument, first_day, last_day):
    return [(instrument, day_number) for day_number in range(first_day, last_day + 1)]


def test_duplicate_groups_are_transitive_and_require_ten_distinct_shared_timestamps(
    spark,
):
    bars_by_symbol = {
        "OLD": instrument_day_range(1, 1, 20),
        "MIDDLE": instrument_day_range(1, 11, 40),
        "NEW": instrument_day_range(1, 31, 60),
        "NINE": instrument_day_range(1, 52, 60) * 3,
        "TWO_VERSIONS": instrument_day_range(2, 1, 5) + instrument_day_range(3, 1, 5),
        "SAME_VERSIONS": instrument_day_range(2, 1, 5) + instrument_day_range(3, 1, 5),
    }
    groups_df = duplicates.find_duplicate_series_groups(
        make_instrument_bars(spark, bars_by_symbol)
    )
    assert collect_sorted_rows(groups_df) == [
        (symbol, "MIDDLE", 3) for symbol in ("MIDDLE", "NEW", "OLD")
    ]


def test_finds_duplicate_pair_when_other_symbols_share_its_bars(spark):
    # Each bar shared by X and Y also appears in six symbols that sort earlier, no two of which share ten bars.
    bars_by_symbol = {
        "X": instrument_day_range(0, 1, 10),
        "Y": instrument_day_range(0, 1, 10),
    }
    for index in range(60):
        neighbour_bars = instrument_day_range(100 + index, 1, 5) + instrument_day_range(
            100 + (index + 1) % 60, 6, 10
        )
        bars_by_symbol[f"A{index:02d}"] = [
            (0, index // 6 + 1),
            *neighbour_bars,
            *instrument_day_range(100 + index, 6, 8),
        ]
        bars_by_symbol[f"B{index:02d}"] = instrument_day_range(
            100 + index, 1, 5
        ) + instrument_day_range(100 + index, 9, 10)
    assert collect_sorted_rows(
        duplicates.find_duplicate_series_groups(
            make_instrument_bars(spark, bars_by_symbol)
        )
    ) == [("X", "X", 2), ("Y", "X", 2)]


def test_groups_many_duplicates_without_generating_all_pairs(spark, monkeypatch):
    edge_counts = []
    original_connect = duplicates.connect
    monkeypatch.setattr(
        duplicates,
        "connect",
        lambda edges_df: edge_counts.append(edges_df.count())
        or original_connect(edges_df),
    )
    groups_df = duplicates.find_duplicate_series_groups(
        make_instrument_bars(
            spark, {f"C{n:04d}": instrument_day_range(1, 1, 12) for n in range(1000)}
        )
    )
    assert collect_sorted_rows(groups_df) == [
        (f"C{n:04d}", "C0000", 1000) for n in range(1000)
    ]
    assert sum(edge_counts) < 5000


def test_correlated_peers_are_exact_for_small_input(spark):
    closes_by_symbol = {
        f"S{seed}": random_walk(seed, 101, step=0.06) for seed in range(4)
    }
    bars_df = make_daily_bars(
        spark,
        **closes_by_symbol,
        FLAT=[5.0] * 101,
        SHORT=random_walk(9, 50),
        STEADY=[2.0**n for n in range(101)],
    )
    actual = collect_sorted_rows(
        correlated_peers(bars_df, date(2024, 1, 2), day(101).date())
    )
    correlations = np.corrcoef(
        np.diff(np.log(list(closes_by_symbol.values()))).clip(-0.1, 0.1)
    )
    assert actual == [
        (f"S{symbol_index}", rank, f"S{peer_index}", pytest.approx(row[peer_index]))
        for symbol_index, row in enumerate(correlations)
        for rank, peer_index in enumerate(np.argsort(-row)[1:], 1)
    ]


def test_large_dataset_meets_error_bound_without_using_a_single_block(
    spark, large_tables, monkeypatch
):
    vectors_df = materialize(
        return_vectors(
            MarketTables(spark, large_tables).bars, date(2025, 1, 1), date(2025, 5, 31)
        )
    )
    block_sizes = []
    original_pairs_within_blocks = peers._pairs_within_blocks
    monkeypatch.setattr(
        peers,
        "_pairs_within_blocks",
        lambda *args: block_sizes.append(args[1])
        or original_pairs_within_blocks(*args),
    )
    peers_pdf = nearest_peers(
        vectors_df, peers=5, tolerance=0.02, block_rows=128
    ).toPandas()

    matrix = np.array(vectors_df.toArrow()["vector"].to_pylist())
    exact_correlations = matrix @ matrix.T - 2 * np.eye(len(matrix))
    assert 2 * max(block_sizes) < len(matrix) and len(peers_pdf) == 5 * len(matrix)
    assert (
        np.sort(exact_correlations)[:, -5:].mean() - peers_pdf["correlation"].mean()
        < 0.03
    )


def test_nearest_peers_raises_when_search_stops_improving(spark):
    vectors_df = create_df(
        spark,
        "symbol string, vector array<double>",
        [("A", [1.0, 0.0]), ("B", [0.0, 1.0])],
    )
    with pytest.raises(RuntimeError, match="stopped improving"):
        nearest_peers(vectors_df, peers=1, tolerance=-1, block_rows=4)


def test_blocked_search_approximates_exact_nearest_peers(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 100))[
        rng.integers(40, size=3000)
    ] + 1.2 * rng.normal(size=(3000, 100))
    vectors[:1000] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(str(index), vector) for index, vector in enumerate(vectors.tolist())]
    vectors_df = create_df(spark, "symbol string, vector array<double>", rows)

    peers_pdf = nearest_peers(
        vectors_df, peers=5, tolerance=0.02, block_rows=64
    ).toPandas()
    exact_correlations = vectors @ vectors.T
    assert np.allclose(
        peers_pdf["correlation"],
        exact_correlations[
            peers_pdf["symbol"].astype(int), peers_pdf["peer"].astype(int)
        ],
        rtol=1e-9,
    )
    assert (
        len(peers_pdf.query("symbol != peer").drop_duplicates(["symbol", "peer"]))
        == 5 * 3000
    )
    np.fill_diagonal(exact_correlations, -1)
    assert (
        np.sort(exact_correlations)[:, -5:].mean() - peers_pdf["correlation"].mean()
        < 0.03
    )
