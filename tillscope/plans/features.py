"""Feature selection and principal component analysis (PCA) queries."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.jobs.reduction import KEY, run_holdout, run_reduction, score_unlabelled
from tillscope.operators.basket_components import basket_components
from tillscope.operators.baskets import basket_items, count_baskets
from tillscope.operators.centres import assign_nearest_centre
from tillscope.operators.components import (
    ComponentModel,
    component_names,
    fit_components,
    project,
    project_vectors,
)
from tillscope.operators.kmeans import KMeans
from tillscope.operators.moments import compute_correlations, compute_vector_moments
from tillscope.operators.selection import (
    class_totals,
    summarize_validation_errors,
    rank_features,
    score_sparse_features,
)
from tillscope.plans.views import purchases, usable_embeddings, usable_responses
from tillscope.session import (
    run_concurrently,
    create_local_dataframe,
    resolve_output_dir,
    stage,
)
from tillscope.sources.models import save_model
from tillscope.sources.storage import write_table
from tillscope.sources.synthetic import generate_synthetic_table
from tillscope.sources.tables import (
    EMBEDDING_WIDTH,
    HEALTH_FEATURES,
    HEALTH_LABEL,
    read_table,
    table_path,
)


def feature_reduction_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the feature reduction job and return two selected features and two components per response."""
    output_dir = resolve_output_dir(spark, output, "reduction")
    return run_reduction(
        spark,
        table_path(data_dir, "health_survey"),
        output_dir,
        features=HEALTH_FEATURES,
    ).reduced


def labelled_table_reduction_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run feature reduction on order lines and store metrics, given only the label and keys; return the features."""
    output_dir = resolve_output_dir(spark, output, "reductions")

    def reduce_features(table_name: str, label_col: str, *key_cols: str) -> DataFrame:
        result = run_reduction(
            spark,
            table_path(data_dir, table_name),
            f"{output_dir}/{table_name}",
            label_col,
            keys=key_cols,
        )
        return result.features.select(F.lit(table_name).alias("source"), "*")

    order_features_df, store_features_df = run_concurrently(
        spark,
        lambda: reduce_features(
            "lineitem",
            "l_returnflag",
            "l_orderkey",
            "l_partkey",
            "l_suppkey",
            "l_linenumber",
        ),
        lambda: reduce_features("store_metrics", "store_id", "record_id"),
    )
    return order_features_df.union(store_features_df)


def survey_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the patterns of null and negative values that exclude survey responses from modelling."""
    return summarize_validation_errors(
        read_table(spark, data_dir, "health_survey"), HEALTH_FEATURES, HEALTH_LABEL
    )


def synthetic_responses(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate as many synthetic survey responses as there are valid ones.

    Values fall within the survey's ranges. No real IDs or answers are used, so the result can be shared.
    """
    return generate_synthetic_table(
        spark, usable_responses(spark, data_dir).count(), seed=seed
    )


def chi2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the health survey features by chi-squared score against the diagnosis label."""
    class_totals_df = class_totals(
        usable_responses(spark, data_dir), HEALTH_FEATURES, HEALTH_LABEL
    )
    return rank_features(class_totals_df, HEALTH_FEATURES).drop("n")


def chi2_products_by_country(
    spark: SparkSession, data_dir: str, keep: int = 50
) -> DataFrame:
    """Compute each product's chi-squared score against the basket's country."""
    lines_df = purchases(spark, data_dir).where("country IS NOT NULL")
    observed_df = (
        basket_items(lines_df, ["country"])
        .groupBy("description", "country")
        .agg(F.count("*").alias("observed"))
    )
    country_totals_df = count_baskets(lines_df, ["country"]).withColumnRenamed(
        "total_baskets", "rows"
    )
    return score_sparse_features(
        observed_df, country_totals_df, "description", "country", keep
    ).withColumnRenamed("total", "baskets")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise covariance and correlation of the health survey features."""
    return compute_correlations(usable_responses(spark, data_dir), HEALTH_FEATURES)


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit PCA on the health survey and return each component's loadings and explained variance ratio."""
    model = fit_components(usable_responses(spark, data_dir), HEALTH_FEATURES)
    explained_variance = zip(
        model.variance_ratios, accumulate(model.variance_ratios), strict=True
    )
    rows = [
        (index + 1, feature, loading, *ratios)
        for index, ratios in enumerate(explained_variance)
        for feature, loading in zip(HEALTH_FEATURES, model.axes[index], strict=True)
    ]
    schema = "component int, feature string, loading double, variance_ratio double, cumulative_ratio double"
    return create_local_dataframe(spark, rows, schema)


def pca_score_pending_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a PCA model on labelled responses, then use it to project the unlabelled ones."""
    model = fit_components(usable_responses(spark, data_dir), HEALTH_FEATURES)
    model_path = save_model(
        spark,
        model,
        f"{resolve_output_dir(spark, output, 'components')}/components.json",
    )
    return score_unlabelled(read_table(spark, data_dir, "health_survey"), model_path)


def pca_variance_target(
    spark: SparkSession, data_dir: str, share: float = 0.5
) -> DataFrame:
    """Project the embeddings onto the fewest components that explain ``share`` of the variance."""
    embeddings_df = usable_embeddings(spark, data_dir)
    model = ComponentModel.from_moments(
        compute_vector_moments(embeddings_df, "embedding", EMBEDDING_WIDTH)
    )
    return project_vectors(
        embeddings_df, "vec_id", "embedding", model, model.components_for(share)
    )


def basket_pca_variance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the variances of the basket matrix's top five components and write their ``loadings`` table."""
    components = basket_components(purchases(spark, data_dir))
    write_table(
        components.loadings,
        resolve_output_dir(spark, output, "basket-components"),
        "loadings",
    )
    return components.variances


def survey_component_clusters(
    spark: SparkSession, data_dir: str, k: int = 4
) -> DataFrame:
    """Cluster respondents with k-means on the first two principal components."""
    responses_df = usable_responses(spark, data_dir)
    component_cols = component_names(2)
    projected_df = project(
        responses_df, HEALTH_FEATURES, fit_components(responses_df, HEALTH_FEATURES)
    )
    points_df = stage(projected_df.select(KEY, HEALTH_LABEL, *component_cols), "points")
    (model,) = KMeans(component_cols, KEY, [k]).fit(points_df)
    return assign_nearest_centre(points_df, component_cols, model.centres).select(
        *points_df.columns, "cluster"
    )


def reduced_feature_holdout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2025-01-01",
) -> DataFrame:
    """Fit two components on responses before ``cutoff`` and predict the diagnosis for each later response."""
    return run_holdout(
        read_table(spark, data_dir, "health_survey"),
        cutoff,
        resolve_output_dir(spark, output, "holdout"),
    )
