"""Customer RFM (recency, frequency, monetary value) and retention queries."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.incremental.customers import customer_lines, merge_customers, stored_rfm
from tillscope.incremental.loads import merge_monthly_loads
from tillscope.jobs.customers import (
    read_rfm,
    store_monthly_rfm,
    store_rfm,
    store_rfm_of_exports,
)
from tillscope.operators.cohorts import retention
from tillscope.operators.rfm import (
    RFM_COLUMNS,
    aggregate_customer_totals_from_orders,
    rfm,
    with_recency,
)
from tillscope.operators.scores import quantile_scores
from tillscope.operators.segments import Z_SCORE_COLUMNS, standardize_rfm
from tillscope.plans.views import valid_sales
from tillscope.session import resolve_output_dir
from tillscope.sources.state import BatchStore
from tillscope.sources.tables import read_table


def rfm_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute RFM metrics per customer and write them to the ``rfm`` table."""
    return store_rfm(
        read_table(spark, data_dir, "invoice_lines"),
        resolve_output_dir(spark, output, "rfm"),
    )


def rfm_standardized(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the RFM table, read it back and standardize the metrics to z-scores."""
    output_dir = resolve_output_dir(spark, output, "rfm")
    rfm_table(spark, data_dir, output_dir)
    return standardize_rfm(read_rfm(spark, f"{output_dir}/rfm")).select(
        "customer_id", *Z_SCORE_COLUMNS
    )


def rfm_from_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the RFM table from branch exports, valuing each unpriced line at 1.0."""
    files_df = read_table(spark, data_dir, "invoice_files")
    return store_rfm_of_exports(
        files_df, resolve_output_dir(spark, output, "rfm-from-exports")
    )


def rfm_from_order_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RFM table from normalized order, line item and product tables."""
    tables = (
        read_table(spark, data_dir, name) for name in ("lineitem", "orders", "part")
    )
    return with_recency(aggregate_customer_totals_from_orders(*tables)).select(
        *RFM_COLUMNS
    )


def rfm_incremental_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert unprocessed files in monthly batches and return the updated RFM table."""
    store = BatchStore(spark, resolve_output_dir(spark, output, "stored-rfm"))
    merge_monthly_loads(store, data_dir, customer_lines, merge_customers)
    return stored_rfm(store)


def rfm_monthly_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write month-end RFM snapshots so that each month can be overwritten independently."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    return store_monthly_rfm(
        lines_df, resolve_output_dir(spark, output, "rfm-snapshots")
    )


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a quintile score from 1 to 5 for each RFM metric."""
    return quantile_scores(rfm(valid_sales(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and cumulative spend for each monthly acquisition cohort."""
    return retention(valid_sales(spark, data_dir))
