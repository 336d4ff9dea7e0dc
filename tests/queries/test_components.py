"""Tests for the PCA queries, validated against a reference SVD of the full dataset."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tests import brute_force
from tillscope.plans.features_sql import CHI2_SCORES
from tillscope.plans.shared_sql import PURCHASES_CTE
from tillscope.sources.synthetic import HEALTH_RANGES
from tillscope.sources.tables import HEALTH_FEATURES

FEATURES = list(HEALTH_FEATURES)
PLANE = ["pc1", "pc2"]


@pytest.fixture(params=["sample", "odd"])
def tables(request):
    return request.param


def complete_responses(run, condition="diagnostico IS NOT NULL"):
    completeness_filter = " AND ".join(f"{feature} >= 0" for feature in FEATURES)
    return run.sql(
        f"SELECT * FROM health_survey WHERE {completeness_filter} AND {condition} ORDER BY response_id"
    )


def project_onto_components(responses, train):
    axes, _ = brute_force.principal_axes(train[FEATURES])
    return brute_force.z_scores(responses[FEATURES], train[FEATURES]) @ axes[:2].T


@pytest.mark.parametrize("name", ["feature_reduction_job"])
def test_reduction_selects_two_features_and_projects_all_eight(run):
    labelled = complete_responses(run)
    actual = run.frame("response_id")
    selected_features = sorted(
        run.sql(CHI2_SCORES).query("selected").feature, key=FEATURES.index
    )
    assert actual[["response_id", "diagnostico"]].equals(
        labelled[["response_id", "diagnostico"]]
    )
    assert set(map(tuple, actual.kept_features)) == {tuple(selected_features)}
    assert np.array_equal(np.stack(actual.kept_values), labelled[selected_features])
    assert_allclose(
        actual[PLANE], project_onto_components(labelled, labelled), atol=1e-9
    )


@pytest.mark.parametrize("name", ["pca_components"])
def test_components_are_orthonormal_and_sorted_by_descending_variance(run):
    axes, ratios = brute_force.principal_axes(complete_responses(run)[FEATURES])
    actual = run.frame("component")
    loadings = actual.pivot(index="component", columns="feature", values="loading")[
        FEATURES
    ].to_numpy()
    assert_allclose(loadings @ loadings.T, np.eye(8), atol=1e-9)
    assert_allclose(loadings[ratios > 1e-9], axes[ratios > 1e-9], atol=1e-8)
    assert_allclose(actual.variance_ratio, ratios.repeat(8), atol=1e-9)
    assert_allclose(actual.cumulative_ratio, ratios.cumsum().repeat(8))


@pytest.mark.parametrize("name", ["pca_score_pending_rows"])
def test_pending_rows_are_scored_with_pca_fitted_on_labelled_rows(run):
    labelled = complete_responses(run)
    pending = complete_responses(run, "diagnostico IS NULL")
    actual = run.frame("response_id")
    projections = project_onto_components(pending, labelled)
    squared_norms = np.square(
        brute_force.z_scores(pending[FEATURES], labelled[FEATURES])
    ).sum(axis=1)
    assert list(actual.response_id) == list(pending.response_id)
    assert_allclose(actual[PLANE], projections, atol=1e-9)
    assert_allclose(
        actual.residual, squared_norms - np.square(projections).sum(axis=1), atol=1e-9
    )


@pytest.mark.parametrize("name", ["survey_component_clusters"])
def test_respondents_are_clustered_on_first_two_components(run):
    labelled = complete_responses(run)
    actual = run.frame("response_id")
    assert_allclose(
        actual[PLANE], project_onto_components(labelled, labelled), atol=1e-9
    )
    brute_force.assert_is_kmeans(actual[PLANE].to_numpy(), actual.cluster, 4)


@pytest.mark.parametrize("name", ["reduced_feature_holdout"])
def test_holdout_rows_are_classified_by_nearest_training_centroid(run):
    labelled = complete_responses(run)
    train = labelled[labelled.submitted_at < "2025-01-01"]
    test = labelled[labelled.submitted_at >= "2025-01-01"]
    centroids = (
        pd.DataFrame(project_onto_components(train, train))
        .groupby(train.diagnostico.to_numpy())
        .mean()
    )
    actual = run.frame("response_id")
    assert list(actual.response_id) == list(test.response_id)
    assert list(actual.predicted) == list(
        centroids.index[
            brute_force.nearest_centres(
                project_onto_components(test, train), centroids.to_numpy()
            )
        ]
    )


@pytest.mark.parametrize("name", ["pca_variance_target"])
def test_keeps_fewest_components_that_explain_half_the_variance(run):
    validity_filter = (
        "len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64"
    )
    vectors = np.stack(
        run.sql(
            f"SELECT * FROM embeddings WHERE {validity_filter} ORDER BY vec_id"
        ).embedding
    )
    axes, ratios = brute_force.principal_axes(vectors)
    num_components = 1 + np.searchsorted(ratios.cumsum(), 0.5)
    actual = run.frame("vec_id", "component")
    assert_allclose(
        actual.score,
        (brute_force.z_scores(vectors) @ axes[:num_components].T).ravel(),
        atol=1e-8,
    )
    assert_allclose(
        actual.variance_ratio, np.tile(ratios[:num_components], len(vectors))
    )


@pytest.mark.parametrize("name", ["basket_pca_variance"])
def test_basket_variances_match_dense_pca(run):
    items = run.sql(
        f"WITH {PURCHASES_CTE} SELECT DISTINCT invoice_no, description FROM purchases"
    )
    row_indices, column_indices = (items[column].factorize()[0] for column in items)
    matrix = np.zeros(
        (row_indices.max() + 1, column_indices.max() + 1), dtype=np.float32
    )
    matrix[row_indices, column_indices] = 1
    counts = (matrix.T @ matrix).astype(float)
    covariance = (
        counts - np.outer(counts.diagonal(), counts.diagonal()) / len(matrix)
    ) / (len(matrix) - 1)
    actual = run.frame("component")
    assert_allclose(
        actual.variance, np.linalg.eigvalsh(covariance)[::-1][:5], rtol=0.005
    )
    assert_allclose(actual.total_variance, covariance.trace())
    assert_allclose(actual.variance_ratio, actual.variance / covariance.trace())


@pytest.mark.parametrize("name", ["synthetic_responses"])
def test_synthetic_responses_are_in_range_and_have_sequential_ids(run):
    labelled = complete_responses(run)
    actual = run.frame("response_id")
    assert list(actual.response_id) == list(range(len(labelled)))
    for feature, (low, high) in HEALTH_RANGES.items():
        assert actual[feature].between(low, high - 1).all()
    assert abs(actual.ingresos.corr(labelled.ingresos)) < 0.25


@pytest.mark.parametrize("name", ["labelled_table_reduction_job"])
@pytest.mark.parametrize(
    ("source", "label", "features"),
    [
        (
            "lineitem",
            "l_returnflag",
            ["l_quantity", "l_extendedprice", "l_discount", "l_tax"],
        ),
        (
            "store_metrics",
            "store_id",
            ["delivery", "tiempo_entrega", "ads", "ventas", "age", "edad"],
        ),
    ],
)
def test_labelled_table_reduction_uses_numeric_non_label_columns(
    run, source, label, features
):
    validity_filter = " AND ".join(
        f"isfinite({feature}) AND {feature} >= 0" for feature in features
    )
    labelled = run.sql(
        f"SELECT * FROM {source} WHERE {label} IS NOT NULL AND {validity_filter}"
    )
    actual = run.frame("feature").query("source == @source").set_index("feature")
    assert sorted(features) == list(actual.index) and set(actual.n) == {len(labelled)}

    actual = actual.loc[features]
    observed = labelled.groupby(label)[features].sum()
    expected = np.outer(labelled.groupby(label).size() / len(labelled), observed.sum())
    chi2_scores = ((observed - expected) ** 2 / expected).sum(min_count=1)
    assert_allclose(actual.score, chi2_scores, rtol=1e-6)
    assert set(actual.index[actual.selected]) == set(chi2_scores.nlargest(2).index)
    axes, ratios = brute_force.principal_axes(labelled[features])
    assert_allclose(actual[["loading1", "loading2"]].T, axes[:2], atol=1e-6)
    assert_allclose(actual[["ratio1", "ratio2"]].iloc[0], ratios[:2])


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "name",
    [
        "basket_pca_variance",
        "feature_reduction_job",
        "labelled_table_reduction_job",
        "pca_components",
        "pca_score_pending_rows",
        "pca_variance_target",
        "reduced_feature_holdout",
        "survey_component_clusters",
        "synthetic_responses",
    ],
)
def test_empty_input_returns_no_rows(run):
    assert len(run.result) == 0
