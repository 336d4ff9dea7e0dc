"""Queries that run a streaming job over all available input and return its persisted result.

When rerun with the same ``output``, each query processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillscope.incremental.rules import RULES
from tillscope.operators.segments import STANDARD_MODEL
from tillscope.session import resolve_output_dir
from tillscope.sources.state import BatchStore
from tillscope.sources.tables import (
    HEALTH_FEATURES,
    HEALTH_LABEL,
    read_table,
    stream_table,
)
from tillscope.streaming import (
    baskets,
    customers,
    features,
    online_segments,
    sales,
    stores,
)


def _await_batch_store(
    spark: SparkSession, query: StreamingQuery, folder: str
) -> BatchStore:
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return BatchStore(spark, folder)


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return daily totals from the branch exports, ignoring duplicate files."""
    output_dir = resolve_output_dir(spark, output, "stream-exports")
    query = sales.ingest_files(
        stream_table(spark, data_dir, "invoice_files"), output_dir
    )
    return _await_batch_store(spark, query, output_dir).read(sales.DAILY_TOTALS)


def stream_clean_daily_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return daily totals of valid invoice lines per country, with subtotals for late-arriving lines."""
    output_dir = resolve_output_dir(spark, output, "stream-lines")
    query = sales.clean_lines(
        stream_table(spark, data_dir, "invoice_lines"), output_dir
    )
    return _await_batch_store(spark, query, output_dir).read(sales.COUNTRY_TOTALS)


def stream_rfm(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each customer's current recency, frequency and monetary value."""
    output_dir = resolve_output_dir(spark, output, "stream-rfm")
    query = customers.track_customers(
        stream_table(spark, data_dir, "invoice_lines"), output_dir
    )
    return customers.current_rfm(_await_batch_store(spark, query, output_dir))


def stream_segment_sizes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the current customer count and total monetary value of each segment of the standard model."""
    output_dir = resolve_output_dir(spark, output, "stream-segments")
    query = customers.track_segment_sizes(
        stream_table(spark, data_dir, "invoice_lines"), output_dir, STANDARD_MODEL
    )
    return _await_batch_store(spark, query, output_dir).read(customers.SEGMENT_SIZES)


def stream_online_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the centroid history from updating the standard model online as customer data arrives."""
    output_dir = resolve_output_dir(spark, output, "online-segments")
    query = online_segments.track_online_segments(
        stream_table(spark, data_dir, "invoice_lines"), output_dir, STANDARD_MODEL
    )
    return _await_batch_store(spark, query, output_dir).read(
        online_segments.CENTRE_HISTORY
    )


def stream_pair_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the current association rules between product pairs."""
    output_dir = resolve_output_dir(spark, output, "stream-rules")
    query = baskets.track_pair_rules(
        stream_table(spark, data_dir, "invoice_lines"), output_dir
    )
    return _await_batch_store(spark, query, output_dir).read(RULES)


def stream_delivery_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str = "2025-01-01",
) -> DataFrame:
    """Return one alert per delivery on or after ``since`` that falls outside its store's historical IQR fences."""
    output_dir = resolve_output_dir(spark, output, "stream-alerts")
    history = read_table(spark, data_dir, "store_metrics")
    query = stores.emit_delivery_alerts(
        stream_table(spark, data_dir, "store_metrics"), history, since, output_dir
    )
    return _await_batch_store(spark, query, output_dir).read(stores.ALERTS)


def stream_rolling_age_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return customer age statistics over four-week sliding windows that start each Monday."""
    output_dir = resolve_output_dir(spark, output, "stream-ages")
    query = stores.track_ages(
        stream_table(spark, data_dir, "store_metrics"), output_dir
    )
    return (
        _await_batch_store(spark, query, output_dir).read(stores.PERIODS).drop("batch")
    )


def stream_chi2_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the chi-squared scores of the health survey features for each quarter."""
    output_dir = resolve_output_dir(spark, output, "stream-scores")
    responses = stream_table(spark, data_dir, "health_survey")
    query = features.track_feature_scores(
        responses, HEALTH_FEATURES, HEALTH_LABEL, output_dir
    )
    return _await_batch_store(spark, query, output_dir).read(features.SCORES)
