"""Tests for k-means and silhouette scores on edge-case datasets."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests import brute_force
from tests.support import assert_same_rows
from tillscope.errors import ConvergenceError
from tillscope.operators.centres import move_centres, assign_nearest_centre
from tillscope.operators.kmeans import KMeans, adjusted_rand_index
from tillscope.operators.kmeans_passes import SAMPLING_PASSES, KMeansPasses
from tillscope.operators.prediction import predict_by_nearest_class
from tillscope.operators.segments import Z_SCORE_COLUMNS, compute_k_selection_metrics
from tillscope.operators.silhouette import (
    estimate_silhouette,
    exact_silhouette,
    squared_silhouette,
)
from tillscope.session import create_local_dataframe

AXES = ["x", "y", "z"]


def make_points_df(spark, points, labels=None):
    labels = np.zeros(len(points)) if labels is None else labels
    rows = (
        (key, int(labels[key]), *map(float, point)) for key, point in enumerate(points)
    )
    return create_local_dataframe(
        spark, rows, "key bigint, label int, x double, y double, z double"
    )


def long_tailed_points(size):
    """Generate standardized log-normal points, with one third duplicates and one extreme outlier."""
    points = np.random.default_rng(1).lognormal(size=(size, 3))
    points[: size // 3], points[-1] = 1, (1, 300, 300)
    return brute_force.z_scores(points)


def test_ties_use_lowest_centre_index_and_empty_clusters_keep_their_centres(spark):
    points_df = make_points_df(spark, [(0, 0, 0), (2, 0, 0)])
    centres = [(1, 0, 0), (-1, 0, 0), (9, 9, 9)]
    assert_same_rows(
        assign_nearest_centre(points_df, AXES, centres).select(
            "cluster", "squared_distance"
        ),
        [(0, 1.0), (0, 1.0)],
    )
    updated = move_centres(points_df, AXES, centres)
    assert (updated.centres, updated.members, updated.inertia) == (
        [[1, 0, 0], [-1, 0, 0], [9, 9, 9]],
        [2, 0, 0],
        2,
    )


def test_fit_with_few_candidates_converges_on_full_dataset_regardless_of_partitioning(
    spark,
):
    points = long_tailed_points(6000)
    kmeans = KMeans(AXES, "key", candidates=10)
    (model,), (repartitioned_model,) = (
        kmeans.fit(make_points_df(spark, points).repartition(num_partitions))
        for num_partitions in (1, 7)
    )
    brute_force.assert_is_kmeans(
        points, brute_force.nearest_centres(points, model.centres), 4
    )
    assert_allclose(model.centres, repartitioned_model.centres)


def test_points_missed_by_candidate_sampling_still_get_centres(spark):
    points = np.array(
        [(0, 0, 0)] * 2000 + [(9, 9, 9)] * 2000 + [(0, 0, 0.001), (9, 9.001, 9)]
    )
    (model,) = KMeans(AXES, "key", candidates=1).fit(make_points_df(spark, points))
    assert_allclose(sorted(model.centres), np.unique(points, axis=0), atol=1e-9)


def test_centres_per_group_are_capped_by_distinct_point_count(large_spark):
    points = (
        [(1, 1, 1)] * 3
        + [(0, 0, 0), (0, 0, 0), (5, 0, 0)]
        + [(x, 0, 0) for x in (0, 1, 10, 20, 30)]
    )
    points_df = make_points_df(large_spark, points, [0] * 3 + [1] * 3 + [2] * 5)
    models_df = (
        KMeans(AXES, "key")
        .fit_per_group(points_df, ["label"])
        .selectExpr("label", "size(centres)", "inertia")
    )
    assert_same_rows(models_df, [(0, 1, 0.0), (1, 2, 0.0), (2, 4, 0.5)])


def test_every_pass_and_initialization_ranking_use_full_dataset(spark, monkeypatch):
    points = np.random.default_rng(3).uniform(size=(30_000, 3))
    original_advance = KMeansPasses.advance
    calls = []

    def spy_advance(passes, pass_number, trials, totals):
        calls.append(
            (trials, totals, original_advance(passes, pass_number, trials, totals))
        )
        return calls[-1][2]

    monkeypatch.setattr(KMeansPasses, "advance", spy_advance)
    KMeans(AXES, "key", [7]).fit(make_points_df(spark, points))
    assert all(
        sum(totals["members"].to_pylist()) == len(trials) * len(points)
        for trials, totals, _ in calls
    )
    initial_trials, _, (best_trial,) = calls[SAMPLING_PASSES + 1]
    inertias = [
        brute_force.squared_distances(points, trial.proposal).min(axis=1).sum()
        for trial in initial_trials
    ]
    assert (
        len(initial_trials) > 1
        and best_trial.centres == initial_trials[np.argmin(inertias)].proposal
    )


@pytest.mark.parametrize(
    "fit",
    [KMeans.fit, lambda kmeans, points_df: kmeans.fit_per_group(points_df, ["label"])],
)
def test_fit_raises_when_not_converged(spark, fit):
    with pytest.raises(ConvergenceError):
        fit(
            KMeans(AXES, "key", candidates=2, max_shift=0, max_iterations=1),
            make_points_df(spark, long_tailed_points(3000)),
        )


def test_multi_block_group_fit_matches_standalone_fit(spark):
    points_df = make_points_df(spark, long_tailed_points(20_000))
    (standalone,), (grouped,) = (
        KMeans(AXES, "key").fit(points_df),
        KMeans(AXES, "key").fit_per_group(points_df, ["label"]).collect(),
    )
    assert_allclose(grouped.centres, standalone.centres)


@pytest.mark.parametrize("block_size", [4000, 65_536])
def test_prediction_supports_high_cardinality_labels(spark, block_size):
    class_means, points = (
        np.random.default_rng(size).normal(size=(size, 3)) for size in (10_001, 300)
    )
    class_means[9000:] = class_means[:1001]
    train_df = make_points_df(spark, class_means, np.arange(len(class_means)))
    actual = (
        predict_by_nearest_class(
            train_df, make_points_df(spark, points), AXES, "label", block_size
        )
        .orderBy("key")
        .toArrow()
    )
    assert actual["predicted"].to_pylist() == list(
        brute_force.nearest_centres(points, class_means)
    )


def test_k_must_be_positive():
    with pytest.raises(ValueError, match="at least 1"):
        KMeans(AXES, "key", [0])


def test_k_sweep_on_identical_points_returns_k_centres_and_null_silhouette(spark):
    points_df = make_points_df(spark, [(0, 0, 0)] * 4).toDF(
        "customer_id", "label", *Z_SCORE_COLUMNS
    )
    metrics = compute_k_selection_metrics(
        points_df, KMeans(Z_SCORE_COLUMNS, "customer_id", [2, 3]).fit(points_df)
    )
    assert_same_rows(metrics, [(k, [[0.0] * 3] * k, 0.0, None) for k in (2, 3)])


def test_adjusted_rand_index_is_invariant_to_label_permutation():
    assert (
        adjusted_rand_index({(0, 1): 5, (1, 0): 3})
        == adjusted_rand_index({(0, 0): 1})
        == 1
    )
    assert adjusted_rand_index(
        {(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 1}
    ) == pytest.approx(-0.5)


def _edge_case_clusterings():
    rng = np.random.default_rng(2)
    blob = rng.normal(size=(3000, 3))
    labels = np.arange(3000) % 3
    adjacent_clusters = blob * 0.7 + np.outer(np.array([0, -2, 2])[labels], [1, 0, 0])
    with_outlier = np.vstack([[-17_000] * 3, adjacent_clusters[1:]])
    overlapping_clusters = np.outer(
        np.array([0, -1, 1])[labels] + (labels == 0) * (-1.0) ** np.arange(3000),
        [1, 0, 0],
    )
    overlapping_clusters[0, 0] = -9400
    return {
        "long tail": (
            long_tailed_points(3000),
            (long_tailed_points(3000)[:, 0] > 0) * 1,
        ),
        "interleaved": (blob, labels),
        "nested scales": (blob * np.array([1e-6, 1, 1e3])[labels, None], labels),
        "on a line": (adjacent_clusters * [1, 0, 0], labels),
        "mean far from the bulk": (with_outlier, labels),
        "one cell astride two neighbours": (overlapping_clusters, labels),
    }


@pytest.mark.parametrize("shape", _edge_case_clusterings())
def test_estimated_silhouettes_are_within_tolerance(spark, shape):
    points, labels = _edge_case_clusterings()[shape]
    scores = brute_force.silhouettes(points, labels)
    actual = sorted(
        estimate_silhouette(
            make_points_df(spark, points, labels), AXES, "label"
        ).collect()
    )
    assert_allclose(
        [row.silhouette for row in actual],
        [scores[labels == row.label].mean() for row in actual],
        atol=0.02,
    )


def test_exact_silhouettes_match_brute_force_across_multiple_blocks(spark):
    points = long_tailed_points(2600)
    labels = np.append(np.arange(2599) % 2 + (points[:-1, 0] > 0), 7)
    vectors_df = make_points_df(spark, points, labels).selectExpr(
        "key", "label", "array(x, y, z) AS vector"
    )
    actual = (
        exact_silhouette(vectors_df, "key", "vector", "label").orderBy("key").toArrow()
    )
    assert_allclose(
        actual["silhouette"], brute_force.silhouettes(points, labels), atol=1e-8
    )


@pytest.mark.parametrize(
    ("points", "labels", "wanted"),
    [
        pytest.param([(0, 0, 0), (1, 0, 0)], [3, 3], [None, None], id="one cluster"),
        pytest.param([(0.1, 0, 0)] * 6, [0, 0, 0, 1, 1, 2], [0.0] * 6, id="all equal"),
        pytest.param(
            [(0.1, 0, 0)] * 3 + [(5, 0, 0)],
            [0, 0, 0, 1],
            [1.0, 1.0, 1.0, 0.0],
            id="one alone",
        ),
    ],
)
def test_degenerate_silhouettes(spark, points, labels, wanted):
    points_df = make_points_df(spark, points, labels).selectExpr(
        "*", "array(x, y, z) AS vector"
    )
    expected = list(zip(labels, wanted, strict=True))
    assert_same_rows(
        squared_silhouette(points_df, AXES, "label").select("label", "silhouette"),
        expected,
    )
    assert_same_rows(
        exact_silhouette(points_df, "key", "vector", "label").select(
            "label", "silhouette"
        ),
        expected,
    )
    assert_same_rows(
        estimate_silhouette(points_df, AXES, "label").select("label", "silhouette"),
        set(expected),
    )
