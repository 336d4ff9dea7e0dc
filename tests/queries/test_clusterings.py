"""Compare the clustering and cluster evaluation queries with brute-force reference implementations."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests import brute_force
from tillscope.errors import EmptyInputError
from tillscope.operators.segments import STANDARD_MODEL
from tillscope.plans.segments import FIXED_START
from tillscope.plans.shared_sql import (
    SEGMENTED_CTE,
    VALID_SALES_CTE,
    exports_cte,
    rfm_sql,
)

MEASURES = ["recency", "frequency", "monetary"]
CUSTOMERS_SQL = f"WITH {SEGMENTED_CTE} SELECT * FROM segmented ORDER BY customer_id"


@pytest.fixture(params=["sample", "odd"])
def tables(request):
    return request.param


def assert_same_customers(actual, expected):
    assert list(actual.customer_id) == list(expected.customer_id)
    assert_allclose(actual[MEASURES], expected[MEASURES])


def assert_converged(points, model):
    """Assert that the centroids are near their cluster means and the inertia is correct, then return the labels."""
    centroids = np.stack(model.centres)
    updated_centroids, labels = brute_force.run_lloyd(points, centroids, 1)
    assert set(labels) == set(range(len(centroids)))
    assert np.linalg.norm(updated_centroids - centroids, axis=1).max() <= 0.05
    assert model.inertia == pytest.approx(np.square(points - centroids[labels]).sum())
    return labels


@pytest.mark.parametrize("name", ["customer_segmentation_job"])
def test_segmentation_clusters_standardized_rfm_features(run):
    actual = run.frame("customer_id")
    assert_same_customers(actual, run.sql(CUSTOMERS_SQL))
    brute_force.assert_is_kmeans(
        brute_force.z_scores(actual[MEASURES]), actual.cluster, 4
    )


@pytest.mark.parametrize("name", ["nightly_retail_refresh"])
def test_initial_refresh_clusters_customers_from_sales_and_deduplicated_exports(run):
    sale_cols = (
        "customer_id, invoice_no::VARCHAR AS invoice_no, invoice_date, total_price"
    )
    expected = run.sql(f"""
        WITH distinct_files AS (SELECT min(file_id) AS file_id, content FROM invoice_files GROUP BY file_name, content),
        {VALID_SALES_CTE}, {exports_cte("distinct_files")},
        all_sales AS (SELECT {sale_cols} FROM sales UNION ALL SELECT {sale_cols} FROM export_sales)
        {rfm_sql("all_sales")} ORDER BY customer_id""")
    actual = run.frame("customer_id")
    assert_same_customers(actual, expected)
    brute_force.assert_is_kmeans(
        brute_force.z_scores(actual[MEASURES]), actual.cluster, 4
    )


@pytest.mark.parametrize("name", ["stream_online_segments"])
def test_online_centroids_match_quarterly_full_recompute_with_decay(run):
    sales = run.sql(f"""
        WITH {VALID_SALES_CTE}
        SELECT epoch(date_trunc('quarter', loaded_at)) AS period, customer_id, sum(total_price) AS monetary,
               epoch_us(max(least(invoice_date, loaded_at))) AS sold,
               (period = min(period) OVER (PARTITION BY customer_id, invoice_no))::INT AS frequency
        FROM sales GROUP BY period, customer_id, invoice_no""")
    day_us = 86_400_000_000
    centroids = np.array(STANDARD_MODEL.centres)
    weights = np.zeros(4)
    previous_time = None
    for period, (_, actual) in zip(
        np.unique(sales.period),
        run.frame("step", "segment").groupby("step"),
        strict=True,
    ):
        history = sales[sales.period <= period]
        now = history.sold.max()
        customer_ids = history.customer_id
        decayed = history[["frequency", "monetary"]].mul(
            0.5 ** ((now - history.sold) / (365 * day_us)), axis=0
        )
        recency = 1 + (now - history.sold.groupby(customer_ids).max()) // day_us
        points = (
            np.column_stack([recency, decayed.groupby(customer_ids).sum()])
            / STANDARD_MODEL.scales
        )
        means, labels = brute_force.run_lloyd(points, centroids, 1)
        decay_factor = (
            0
            if previous_time is None
            else 0.5 ** ((now - previous_time) / (365 * day_us))
        )
        batch_weights = np.bincount(labels, minlength=4) * (1 - decay_factor)
        weights = weights * decay_factor + batch_weights
        previous_time = now
        centroids = centroids + (batch_weights / weights.clip(1e-300))[:, None] * (
            means - centroids
        )
        assert_allclose(actual.filter(like="centre_"), centroids, rtol=1e-6)


@pytest.mark.parametrize("name", ["kmeans_fixed_start"])
def test_fixed_initialization_runs_exactly_ten_iterations(run):
    points = brute_force.z_scores(run.sql(CUSTOMERS_SQL)[MEASURES])
    distances = brute_force.squared_distances(
        points, brute_force.run_lloyd(points, FIXED_START, 10)[0]
    )
    actual = run.frame("customer_id")
    assert list(actual.cluster) == list(distances.argmin(axis=1))
    assert_allclose(actual.squared_distance, distances.min(axis=1), atol=1e-9)


@pytest.mark.parametrize("name", ["kmeans_k_sweep"])
def test_sweep_scores_converged_model_for_each_k(run):
    points = brute_force.z_scores(run.sql(CUSTOMERS_SQL)[MEASURES])
    models = run.frame("k")
    assert (
        [len(centroids) for centroids in models.centres]
        == list(models.k)
        == [2, 3, 4, 5, 6]
    )
    for model in models.itertuples():
        labels = assert_converged(points, model)
        assert model.inertia <= 1.25 * brute_force.best_inertia(points, model.k)
        assert model.silhouette == pytest.approx(
            brute_force.silhouettes(points, labels).mean(), abs=0.01
        )


@pytest.mark.parametrize("name", ["segment_stability"])
def test_stability_reports_adjusted_rand_index_against_first_seed(run):
    points = brute_force.z_scores(run.sql(CUSTOMERS_SQL)[MEASURES])
    models = run.frame("seed")
    assert list(models.seed) == [42, 43, 44, 45, 46]
    assignments = [assert_converged(points, model) for model in models.itertuples()]
    assert_allclose(
        models.agreement,
        [
            brute_force.adjusted_rand_index(labels, assignments[0])
            for labels in assignments
        ],
    )


@pytest.mark.parametrize("name", ["segments_without_outliers"])
def test_outliers_are_excluded_before_scaling(run):
    actual = run.frame("customer_id")
    assert_same_customers(actual, run.sql(CUSTOMERS_SQL))
    features = actual[["frequency", "monetary"]].to_numpy()
    q1, q3 = np.quantile(features, [0.25, 0.75], axis=0)
    assert (
        list(actual.outlier)
        == list((features > q3 + 1.5 * (q3 - q1) + 1e-6).any(axis=1))
        == list(actual.cluster.isna())
    )
    inliers = actual[~actual.outlier]
    brute_force.assert_is_kmeans(
        brute_force.z_scores(inliers[MEASURES]), inliers.cluster, 4
    )


@pytest.mark.parametrize("name", ["segments_per_country"])
def test_each_country_is_clustered_independently(run):
    actual = run.frame("country", "customer_id")
    per_country_sql = rfm_sql("sales WHERE country IS NOT NULL", "country")
    assert_same_customers(
        actual, run.sql(f"WITH {VALID_SALES_CTE} {per_country_sql} ORDER BY 1, 2")
    )
    for _, customers in actual.groupby("country"):
        brute_force.assert_is_kmeans(
            brute_force.z_scores(customers[MEASURES]), customers.cluster, 4
        )


@pytest.mark.parametrize("name", ["segment_quarterly_refit"])
def test_quarterly_refit_warm_starts_from_previous_centroids(run):
    actual = run.frame("quarter", "segment")
    quarter_expr = "date_trunc('quarter', invoice_date)::DATE"
    quarters = run.sql(
        f"WITH {VALID_SALES_CTE} SELECT DISTINCT {quarter_expr} AS start FROM sales ORDER BY 1"
    ).start
    assert list(actual.quarter) == list(quarters.repeat(4))
    centroids = STANDARD_MODEL.centres
    for quarter, segments in actual.groupby("quarter"):
        customers = run.sql(
            f"WITH {VALID_SALES_CTE} "
            + rfm_sql(f"sales WHERE {quarter_expr} <= '{quarter}'")
        )
        centroids, labels = brute_force.run_lloyd(
            customers[MEASURES].to_numpy() / STANDARD_MODEL.scales, centroids, 3
        )
        assert list(segments.customers) == list(np.bincount(labels, minlength=4))
        assert_allclose(segments.filter(like="centre_"), centroids)


@pytest.mark.parametrize("name", ["segment_scatter_sample"])
def test_small_segments_are_not_downsampled(run):
    actual = run.frame("customer_id")
    expected = run.sql(CUSTOMERS_SQL)
    assert expected.segment.value_counts().max() <= 1000
    assert_allclose(
        actual[["segment", "recency", "monetary"]],
        expected[["segment", "recency", "monetary"]],
    )
    assert set(actual.weight) == {1}


@pytest.mark.parametrize("name", ["silhouette_estimate"])
def test_estimated_silhouettes_are_close_to_exact_means(run):
    customers = run.sql(CUSTOMERS_SQL)
    customers["score"] = brute_force.silhouettes(
        customers[["x", "y", "z"]].to_numpy(), customers.segment
    )
    actual = run.frame("segment")
    expected = customers.groupby("segment").score
    assert list(actual.segment) == [-1, *expected.groups]
    assert list(actual.customers) == [len(customers), *expected.size()]
    assert_allclose(
        actual.silhouette, [customers.score.mean(), *expected.mean()], atol=0.01
    )


@pytest.mark.parametrize("name", ["silhouette_squared_per_customer"])
def test_squared_euclidean_silhouettes_are_exact(run):
    customers = run.sql(CUSTOMERS_SQL)
    actual = run.frame("customer_id")
    points = customers[["x", "y", "z"]].to_numpy()
    distances, is_own_cluster = brute_force.mean_distances(
        points, customers.segment, squared=True
    )
    neighbours = np.unique(customers.segment)[
        np.where(is_own_cluster, np.inf, distances).argmin(axis=1)
    ]
    assert list(actual.neighbour) == list(neighbours)
    assert_allclose(
        actual.silhouette,
        brute_force.silhouettes(points, customers.segment, squared=True),
        atol=1e-9,
    )


@pytest.mark.parametrize("name", ["silhouette_labelled_vectors"])
def test_embedding_silhouettes_are_exact(run):
    valid_filter = "label IS NOT NULL AND len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64"
    vectors = run.sql(f"SELECT * FROM embeddings WHERE {valid_filter} ORDER BY vec_id")
    actual = run.frame("vec_id")
    assert actual[["vec_id", "label"]].equals(vectors[["vec_id", "label"]])
    expected = brute_force.silhouettes(
        np.stack(vectors.embedding).astype(float), vectors.label
    )
    assert_allclose(actual.silhouette, expected, atol=1e-9)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("kmeans_fixed_start", 0),
        ("kmeans_k_sweep", 0),
        ("nightly_retail_refresh", 0),
        ("segment_quarterly_refit", 0),
        ("segment_scatter_sample", 0),
        ("segment_stability", 5),
        ("segments_per_country", 0),
        ("segments_without_outliers", 0),
        ("silhouette_estimate", 1),
        ("silhouette_labelled_vectors", 0),
        ("silhouette_squared_per_customer", 0),
        ("stream_online_segments", 0),
    ],
)
def test_queries_handle_empty_tables(run, rows):
    assert len(run.result) == rows


@pytest.mark.parametrize(("name", "tables"), [("customer_segmentation_job", "empty")])
def test_segmentation_job_raises_on_empty_tables(run):
    assert isinstance(run.outcome.exception(), EmptyInputError)
