"""Evaluate fitted and tuned models on held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise, product
from statistics import fmean

import numpy as np

from tests import brute_force as brute
from tests.compare import assert_rows_equal, collect_tuples
from tests.samples import create_df, read, make_tick
from tickloom import queries
from tickloom.plans.market.regimes import assign_regimes
from tickloom.plans.signals.models import forecast_held_out, score_bars, train_and_test


def held_out(ticks: list[dict]) -> dict[tuple, tuple[bool, float]]:
    """Map (symbol, minute) to (next close rose, close / ma5) for the last 20% of minutes."""
    examples = {
        (symbol, bar["timestamp"]): (
            next_bar["last"] > bar["last"],
            bar["last"] / bar["ma5"],
        )
        for symbol, bars in brute.build_minute_bars(
            brute.filter_tradable_ticks(ticks)
        ).items()
        for bar, next_bar in pairwise(bars)
        if next_bar["timestamp"] - bar["timestamp"] == timedelta(minutes=1)
    }
    minutes = sorted({minute for _, minute in examples})
    holdout_start = minutes[len(minutes) * 4 // 5]
    return {
        key: example for key, example in examples.items() if key[1] >= holdout_start
    }


def compute_roc_auc(labelled_scores: list[tuple[bool, float]]) -> float:
    negatives = sorted(score for label, score in labelled_scores if not label)
    positives = [score for label, score in labelled_scores if label]
    return (
        fmean(bisect_left(negatives, x) + bisect_right(negatives, x) for x in positives)
        / 2
        / len(negatives)
    )


def test_next_move_model_auc_is_competitive_with_momentum_baseline(spark, data_root):
    expected = held_out(read(data_root / "sf0.1", "ticks"))
    forecasts = collect_tuples(queries.next_move_model(spark, str(data_root / "sf0.1")))
    assert_rows_equal(
        [row[:3] for row in forecasts],
        [(*key, row[0]) for key, row in expected.items()],
    )
    baseline_auc = compute_roc_auc(list(expected.values()))
    assert compute_roc_auc([row[2:] for row in forecasts]) >= baseline_auc - 0.01 > 0.5


def test_saved_model_reproduces_scores_without_holdout_leakage(
    spark, odd_dir, tmp_path
):
    ticks_path = f"{odd_dir}/ticks.parquet"
    model_path = f"{tmp_path}/model"
    forecasts = collect_tuples(
        train_and_test(spark, ticks_path, model_path, f"{tmp_path}/forecasts")
    )
    expected = held_out(read(odd_dir, "ticks"))
    assert_rows_equal(
        [row[:3] for row in forecasts],
        [(*key, row[0]) for key, row in expected.items()],
    )
    assert all(0 <= row[3] <= 1 for row in forecasts)

    scores = collect_tuples(
        score_bars(spark, ticks_path, model_path, f"{tmp_path}/scores")
    )
    probabilities = [
        (symbol, minute, probability) for symbol, minute, _, probability in forecasts
    ]
    assert_rows_equal([row for row in scores if row[:2] in expected], probabilities)

    holdout_start = min(minute for _, minute in expected)
    perturbed_ticks = [
        (
            row | {"last": 1 / row["last"]}
            if brute.truncate_to_minute(row["timestamp"]) > holdout_start
            else row
        )
        for row in brute.filter_tradable_ticks(read(odd_dir, "ticks"))
    ]
    perturbed_forecasts = forecast_held_out(
        create_df(spark, perturbed_ticks), f"{tmp_path}/other"
    )
    assert_rows_equal(
        [
            row
            for row in collect_tuples(perturbed_forecasts.drop("rose"))
            if row[1] == holdout_start
        ],
        [row for row in probabilities if row[1] == holdout_start],
    )


def test_forecast_handles_constant_prices(spark, tmp_path):
    flat_ticks = create_df(
        spark, [make_tick(minute, "A", minute * 60, 5.0) for minute in range(11)]
    )
    forecasts = collect_tuples(
        forecast_held_out(flat_ticks, f"{tmp_path}/model"), "rose", "p_rise"
    )
    assert len(forecasts) == 2 and all(
        not rose and 0 <= probability < 0.5 for rose, probability in forecasts
    )


def test_market_regimes_have_expected_features_and_compact_clusters(spark, data_root):
    closes_by_hour = defaultdict(list)
    ticks = brute.filter_tradable_ticks(read(data_root / "sf0.01", "ticks"))
    for symbol, bars in brute.build_minute_bars(ticks).items():
        for bar in bars:
            closes_by_hour[symbol, brute.truncate_to_hour(bar["timestamp"])].append(
                bar["last"]
            )

    def compute_features(closes: list[float]) -> tuple[float, float, float]:
        changes = np.diff(closes)
        strength = (
            changes[changes > 0].sum() / abs(changes).sum() if changes.any() else 0.5
        )
        return strength, min(1, 25 * (1 - min(closes) / max(closes))), len(closes) / 60

    result = collect_tuples(queries.market_regimes(spark, str(data_root / "sf0.01")))
    expected = [
        (*key, *compute_features(closes))
        for key, closes in closes_by_hour.items()
        if len(closes) >= 5
    ]
    assert_rows_equal([row[:-1] for row in result], expected)

    points = np.array([row[2:5] for row in result])
    regimes = np.array([row[5] for row in result])
    assert set(regimes) == {0, 1, 2, 3}
    centroids = np.array(
        [points[regimes == regime].mean(axis=0) for regime in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == regimes).mean() >= 0.98
    assert ((points - centroids[regimes]) ** 2).sum() <= 0.65 * len(
        points
    ) * points.var(axis=0).sum()


def test_four_distinct_points_yield_four_regimes_despite_imbalance(spark):
    hourly_features = spark.range(500).selectExpr(
        "IF(id = 1, 0.6D, 0.5D) AS strength",
        "IF(id = 2, 1D, 0D) AS swing",
        "IF(id = 3, 0.99D, 1D)",
    )
    regimes = collect_tuples(
        assign_regimes(hourly_features.toDF("strength", "swing", "activity")), "regime"
    )
    assert len(set(regimes)) == 4


def test_walk_forward_tuning_has_no_lookahead_bias(spark, data_dir):
    expected = []
    for symbol, bars in brute.build_minute_bars(
        brute.filter_tradable_ticks(read(data_dir, "ticks"))
    ).items():
        param_grid = product((5, 10, 30), (30, 35, 40, 48))
        trades_by_params = {
            params: [
                (
                    bar["timestamp"],
                    exit_bar["timestamp"],
                    side * math.log(exit_bar["last"] / bar["last"]),
                )
                for bar, exit_bar in zip(bars, bars[5:])
                if (side := brute.get_signal_side(bar, *params))
            ]
            for params in param_grid
        }
        for hour in {brute.truncate_to_hour(bar["timestamp"]) for bar in bars}:
            candidates = []
            for params, trades in trades_by_params.items():
                train_returns = [
                    log_return
                    for _, exit_time, log_return in trades
                    if hour - timedelta(days=1) <= exit_time < hour
                ]
                hits = sum(log_return > 0 for log_return in train_returns)
                if len(train_returns) >= 3:
                    candidates.append(
                        (
                            -(hits + 1) / (len(train_returns) + 2),
                            -len(train_returns),
                            params,
                            hits,
                        )
                    )
            if candidates:
                _, negated_count, (span, threshold), hits = min(candidates)
                test_returns = [
                    log_return
                    for entry_time, _, log_return in trades_by_params[span, threshold]
                    if brute.truncate_to_hour(entry_time) == hour
                ]
                test_metrics = (
                    len(test_returns),
                    sum(log_return > 0 for log_return in test_returns),
                    fmean(test_returns) if test_returns else None,
                )
                expected.append(
                    (
                        symbol,
                        hour,
                        span,
                        threshold,
                        100 - threshold,
                        -negated_count,
                        hits,
                        *test_metrics,
                    )
                )
    assert expected
    assert_rows_equal(
        collect_tuples(queries.walk_forward_signal_tuning(spark, data_dir)), expected
    )
