"""Cleaned views of the standard tables, shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.cleaning import filter_basket_lines, clean_segmentation_lines
from tillscope.operators.moments import filter_complete_vectors
from tillscope.operators.rfm import rfm
from tillscope.operators.segments import STANDARD_MODEL
from tillscope.operators.selection import filter_usable_rows
from tillscope.sources.tables import (
    EMBEDDING_WIDTH,
    HEALTH_FEATURES,
    HEALTH_LABEL,
    read_table,
)


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines that are valid for computing customer metrics."""
    return clean_segmentation_lines(read_table(spark, data_dir, "invoice_lines"))


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines that are valid for market basket analysis."""
    return filter_basket_lines(read_table(spark, data_dir, "invoice_lines"))


def segmented_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RFM table with each customer's scaled features and segment under the standard model."""
    return STANDARD_MODEL.assign(rfm(valid_sales(spark, data_dir)))


def usable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labeled health survey responses that have no missing or refused answers."""
    return filter_usable_rows(
        read_table(spark, data_dir, "health_survey"), HEALTH_FEATURES, HEALTH_LABEL
    )


def usable_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embeddings that have the expected dimension and only finite values."""
    return filter_complete_vectors(
        read_table(spark, data_dir, "embeddings"), "embedding", EMBEDDING_WIDTH
    )
