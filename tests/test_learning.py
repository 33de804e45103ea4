"""Evaluate the models on held-out samples."""

import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from candlewake import schemas
from candlewake.learning import anomalies, forecasts, profiles
from candlewake.plans import models
from candlewake.plans.sql import expand_sql_template
from tests.builders import (
    day,
    create_df,
    random_walk,
    collect_sorted_rows,
    make_daily_bars,
)
from tests.comparison import run_sql

CUTOFF = models.TRAINING_CUTOFF
FORECASTS = [
    forecasts.forecast_upcoming_cross,
    forecasts.forecast_signal_success,
    forecasts.forecast_volatility,
]
OUTCOMES_SQL = """
    WITH series AS ($daily_series)
    SELECT symbol, bar_date, direction, side, abs(log_return) AS move, count(*) OVER (PARTITION BY symbol) AS days,
        lead(bar_date, 5) OVER later AS fifth, lead(bar_date, 20) OVER later AS twentieth,
        bool_or(direction <> 'Hold') OVER (later ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS crossed,
        side * (lead(c, 20) OVER later - c) > 0 AS succeeded,
        median(abs(log_return)) OVER (later ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING) AS actual
    FROM ($signals)
    WINDOW later AS (PARTITION BY symbol ORDER BY n)
    QUALIFY n > 50
    ORDER BY symbol, bar_date
"""


@pytest.fixture(scope="module")
def outcomes(large_tables):
    return run_sql(expand_sql_template(OUTCOMES_SQL), large_tables).to_pandas()


def split(samples, label_date_col):
    samples = samples.dropna(subset=label_date_col)
    return (
        samples[samples[label_date_col] < CUTOFF],
        samples[samples["bar_date"] >= CUTOFF],
    )


def to_sorted_pandas(df):
    return (
        df.toArrow()
        .sort_by([("symbol", "ascending"), ("bar_date", "ascending")])
        .to_pandas()
    )


def assert_same_samples(predictions, expected, *columns):
    for column in ("symbol", "bar_date", *columns):
        assert predictions[column].tolist() == expected[column].tolist()


def test_upcoming_cross_forecast_has_high_auc(spark, large_tables, outcomes):
    predictions = to_sorted_pandas(models.learn_upcoming_cross(spark, large_tables))
    assert_same_samples(predictions, split(outcomes, "fifth")[1], "crossed")
    assert predictions["probability"].between(0, 1).all()
    positive_ranks = predictions["probability"].rank()[predictions["crossed"]]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        ~predictions["crossed"]
    ).sum()
    assert roc_auc > 0.95


def test_signal_success_forecast_is_no_worse_than_base_rate(
    spark, large_tables, outcomes
):
    predictions = to_sorted_pandas(models.learn_signal_success(spark, large_tables))
    training, holdout = split(outcomes[outcomes["direction"] != "Hold"], "twentieth")
    assert_same_samples(predictions, holdout, "direction", "succeeded")
    assert (
        predictions["probability"].between(0, 1).all()
        and predictions["probability"].nunique() > 1
    )
    brier_score = ((predictions["probability"] - predictions["succeeded"]) ** 2).mean()
    baseline_brier_score = (
        (training["succeeded"].mean() - predictions["succeeded"]) ** 2
    ).mean()
    assert brier_score < 1.01 * baseline_brier_score


def test_volatility_forecast_outperforms_training_mean(spark, large_tables, outcomes):
    predictions = to_sorted_pandas(models.learn_volatility(spark, large_tables))
    training, holdout = split(outcomes, "twentieth")
    assert_same_samples(predictions, holdout)
    assert np.allclose(predictions["actual"], holdout["actual"], rtol=1e-9, atol=1e-15)
    assert predictions["predicted"].between(0, 1).all()
    mae, baseline_mae = (
        (p - predictions["actual"]).abs().mean()
        for p in (predictions["predicted"], training["actual"].mean())
    )
    assert mae < 0.8 * baseline_mae


@pytest.mark.parametrize("forecast", FORECASTS)
def test_forecasts_have_no_lookahead_bias(spark, forecast):
    bars_df = make_daily_bars(
        spark, **{f"S{seed}": random_walk(seed, 500) for seed in range(12)}
    )
    is_future = col("ts").cast("date") > day(400).date()
    perturbed_df = bars_df.withColumn(
        "c", when(is_future, col("seq") % 17 + 1.0).otherwise(col("c"))
    )
    original_predictions, perturbed_predictions = (
        to_sorted_pandas(
            forecast(df, day(300).date()).where(col("bar_date") <= day(400).date())
        ).iloc[:, -1]
        for df in (bars_df, perturbed_df)
    )
    assert original_predictions.nunique() > 5
    assert original_predictions.to_numpy() == pytest.approx(
        perturbed_predictions.to_numpy(), abs=1e-6
    )


@pytest.mark.parametrize("forecast", FORECASTS)
def test_samples_are_scored_with_empty_training_set(spark, forecast):
    predictions = to_sorted_pandas(
        forecast(
            make_daily_bars(spark, A=random_walk(1, 600), FLAT=[1.0] * 80),
            day(1).date(),
        )
    ).iloc[:, -1]
    assert len(predictions) and predictions.between(0, 1).all()


def test_clusters_are_compact(spark, large_tables, outcomes):
    clustered = (
        models.cluster_symbols(spark, large_tables)
        .toPandas()
        .set_index("symbol")
        .sort_index()
    )
    daily_samples = outcomes.assign(
        up=outcomes["side"] > 0, cross=outcomes["direction"] != "Hold"
    ).query("days >= 100")
    features = daily_samples.groupby("symbol").agg(
        typical_move=("move", "median"),
        up_share=("up", "mean"),
        cross_rate=("cross", "mean"),
    )
    pd.testing.assert_frame_equal(clustered.drop(columns="cluster"), features)
    scaled = (features - features.mean()) / features.std(ddof=0)
    within_cluster_sse = (
        ((scaled - scaled.groupby(clustered["cluster"]).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(clustered["cluster"]) == set(range(5))
    assert within_cluster_sse < 0.5 * (scaled**2).to_numpy().sum()


@pytest.mark.parametrize("symbols", [0, 1, 3])
def test_identical_or_few_symbols_share_a_cluster(spark, symbols):
    bars_df = make_daily_bars(
        spark,
        SHORT=[1.0] * 99,
        **{f"S{n}": random_walk(1, 100) for n in range(symbols)},
    )
    clusters = [
        cluster
        for (cluster,) in collect_sorted_rows(
            profiles.cluster_symbols(bars_df), "cluster"
        )
    ]
    assert len(clusters) == symbols and len(set(clusters)) <= 1


def test_market_betas_recover_known_coefficients(spark):
    market_log_prices = np.log(random_walk(1, 100))
    bars_df = make_daily_bars(
        spark,
        **{f"B{beta}": np.exp(market_log_prices * beta).tolist() for beta in (0, 1, 2)},
    )
    assert collect_sorted_rows(
        profiles.market_betas(bars_df), "symbol", "cases", "beta", "r2"
    ) == [
        ("B0", 99, 0.0, None),
        ("B1", 99, pytest.approx(1), pytest.approx(1)),
        ("B2", 99, pytest.approx(2), pytest.approx(1)),
    ]


def test_injected_anomalies_rank_highest(spark):
    rng, rows = np.random.default_rng(0), []
    for seed, scale in enumerate((1e-5, 1.0, 1000.0)):
        closes = np.array(random_walk(seed, 1001)) * scale
        for day_no, (o, c) in enumerate(zip(closes, closes[1:], strict=False), 1):
            high = max(o, c) * rng.uniform(1, 1.01)
            low = min(o, c) * rng.uniform(0.99, 1)
            rows.append({"seq": len(rows), "symbol": f"S{seed}", "ts": day(day_no)})
            rows[-1] |= {
                "o": o,
                "h": high,
                "l": low,
                "c": c,
                "v": rng.lognormal(10, 0.4),
            }
    # Inject synthetic anomalies. The 10x close also makes the next bar look anomalous.
    rows[400]["c"] *= 10
    rows[1300]["v"] *= -1
    rows[1700]["c"] = None
    rows[2500] |= {"h": rows[2500]["l"], "l": rows[2500]["h"]}

    bars_df = create_df(
        spark, schemas.BARS_SCHEMA, [tuple(row.values()) for row in rows]
    )
    ranked = collect_sorted_rows(
        anomalies.rank_anomalies(bars_df), "place", "seq", "score", "reason"
    )
    assert [rank for rank, *_ in ranked] == list(range(1, 3001))
    top_anomalies = {seq: reason for _, seq, _, reason in ranked[:15]}
    assert {400, 1300, 1700, 2500} <= set(top_anomalies) and top_anomalies[
        1300
    ] == "volume"
    assert ranked[0][2] > 3 * statistics.median(score for _, _, score, _ in ranked)
