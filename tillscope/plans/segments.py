"""Queries that fit, apply and evaluate customer segmentation models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.jobs import nightly
from tillscope.jobs.segmentation import (
    run_fixed_start,
    run_quarterly_refit,
    run_segmentation,
    score_customers,
)
from tillscope.operators import segments, silhouette
from tillscope.operators.kmeans import KMeans
from tillscope.operators.ranking import sample_per_group
from tillscope.operators.rfm import rfm
from tillscope.operators.segments import SCALED_COLUMNS, STANDARD_MODEL, Z_SCORE_COLUMNS
from tillscope.plans.views import segmented_customers, usable_embeddings, valid_sales
from tillscope.session import resolve_output_dir
from tillscope.sources.models import save_model
from tillscope.sources.storage import write_table
from tillscope.sources.tables import read_table, table_path

# Initial centroids for reproducible k-means, as z-scores of (recency, frequency, monetary).
FIXED_START = ((-1, 0, 0), (0, 0, 0), (1, 0, 0), (0, 1, 1))
ALL_SEGMENTS = -1


def customer_segmentation_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the segmentation job and return each customer's RFM metrics and cluster."""
    output_dir = resolve_output_dir(spark, output, "segmentation")
    return run_segmentation(
        spark, table_path(data_dir, "invoice_lines"), output_dir
    ).customers


def nightly_retail_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh segments and association rules, publish them as one release and return its customers."""
    release = nightly.run_nightly_refresh(
        spark, data_dir, resolve_output_dir(spark, output, "nightly")
    )
    return release.read(nightly.CUSTOMERS).withColumn(
        "release", F.lit(release.last_batch)
    )


def segment_assignment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Assign each customer to a segment using a saved model, defaulting to ``STANDARD_MODEL``."""
    output_dir = resolve_output_dir(spark, output, "segment-assignment")
    model_path = model_path or save_model(
        spark, STANDARD_MODEL, f"{output_dir}/model.json"
    )
    scored_df = score_customers(
        read_table(spark, data_dir, "invoice_lines"), model_path, output_dir
    )
    return scored_df.select("customer_id", "segment", "squared_distance", "margin")


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size, inertia and RFM means, plus the z-scores of those means across segments."""
    return segments.profiles(segmented_customers(spark, data_dir), "segment")


def segment_migration(
    spark: SparkSession, data_dir: str, since: str = "2025-07-01"
) -> DataFrame:
    """Count customer transitions between segments since the given date."""
    return segments.compute_segment_migration(valid_sales(spark, data_dir), since)


def segment_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each segment's income bands and ages from registration data."""
    return segments.summarize_demographics(
        segmented_customers(spark, data_dir), read_table(spark, data_dir, "people")
    )


def segment_scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 1000
) -> DataFrame:
    """Randomly downsample each segment for a scatter plot of recency against monetary value."""
    sample_df = sample_per_group(
        segmented_customers(spark, data_dir), ["segment"], "customer_id", size
    )
    return sample_df.select("customer_id", "segment", "recency", "monetary", "weight")


def kmeans_fixed_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the clusters after ten k-means iterations from the ``FIXED_START`` centroids."""
    output_dir = resolve_output_dir(spark, output, "fixed-start")
    return run_fixed_start(
        spark, table_path(data_dir, "invoice_lines"), output_dir, FIXED_START
    )


def kmeans_k_sweep(spark: SparkSession, data_dir: str, max_k: int = 6) -> DataFrame:
    """Compute the elbow and silhouette curves for selecting k."""
    points_df = segments.standardize_rfm(rfm(valid_sales(spark, data_dir)))
    k_values = segments.candidate_k_range(points_df, max_k)
    return segments.compute_k_selection_metrics(
        points_df,
        (
            KMeans(Z_SCORE_COLUMNS, "customer_id", k_values).fit(points_df)
            if k_values
            else []
        ),
    )


def segments_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers, excluding large outlier accounts that would distort feature scaling."""
    return segments.cluster_without_outliers(rfm(valid_sales(spark, data_dir)))


def segments_per_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Segment each country independently and write the scaling statistics and centroids to ``country_models``."""
    rfm_df = rfm(valid_sales(spark, data_dir).where("country IS NOT NULL"), ["country"])
    customers_df, models_df = segments.cluster_per_group(rfm_df, ["country"])
    write_table(
        models_df,
        resolve_output_dir(spark, output, "country-segments"),
        "country_models",
    )
    return customers_df


def segment_stability(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] = (42, 43, 44, 45, 46)
) -> DataFrame:
    """Measure agreement between clusterings fitted with different random seeds."""
    return segments.evaluate_seed_stability(
        segments.standardize_rfm(rfm(valid_sales(spark, data_dir))), seeds
    )


def segment_quarterly_refit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the standard model for each successive quarter and return the centroids."""
    output_dir = resolve_output_dir(spark, output, "quarterly-refit")
    return run_quarterly_refit(
        spark, table_path(data_dir, "invoice_lines"), output_dir, STANDARD_MODEL
    )


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean Euclidean silhouette score per segment and overall (labelled ``ALL_SEGMENTS``)."""
    per_segment_df = silhouette.estimate_silhouette(
        segmented_customers(spark, data_dir), SCALED_COLUMNS, "segment"
    )
    overall_df = silhouette.overall_silhouette(per_segment_df).withColumn(
        "segment", F.lit(ALL_SEGMENTS)
    )
    return per_segment_df.unionByName(overall_df).withColumnRenamed(
        "members", "customers"
    )


def silhouette_squared_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's squared Euclidean silhouette score and nearest neighbouring segment."""
    scored_df = silhouette.squared_silhouette(
        segmented_customers(spark, data_dir), SCALED_COLUMNS, "segment"
    )
    return scored_df.select("customer_id", "segment", "silhouette", "neighbour")


def silhouette_labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Euclidean silhouette score for each labelled embedding."""
    labelled_df = usable_embeddings(spark, data_dir).where("label IS NOT NULL")
    return silhouette.exact_silhouette(labelled_df, "vec_id", "embedding", "label")
