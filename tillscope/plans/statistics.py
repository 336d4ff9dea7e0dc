"""Descriptive statistics queries, both exact and sketch-based."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.dates import month_label, period_start
from tillscope.jobs.descriptive import run_descriptive_report
from tillscope.operators.measures import describe_sheets, extract_measures
from tillscope.operators.sketches import (
    approximate_box_summary,
    build_distinct_sketches,
    find_heavy_hitters,
    roll_up_sketches,
)
from tillscope.operators.statistics import (
    box_summary,
    describe,
    frequency_table,
    fit_linear_trend,
    outliers,
    scatter_density,
    scatter_points,
)
from tillscope.plans.views import purchases, valid_sales
from tillscope.session import resolve_output_dir
from tillscope.sources.storage import write_table
from tillscope.sources.tables import (
    HEALTH_FEATURES,
    HEALTH_LABEL,
    read_table,
    table_path,
)


def descriptive_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full descriptive report job on the store metrics and return its 14 statistics."""
    output_dir = resolve_output_dir(spark, output, "descriptive-report")
    return run_descriptive_report(
        spark, table_path(data_dir, "store_metrics"), output_dir, save=True
    ).statistics


def metric_alias_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four measures from each row of the store metric files, resolving header aliases."""
    return extract_measures(read_table(spark, data_dir, "metric_files"))


def metric_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for each measure in each store metric file."""
    return describe_sheets(read_table(spark, data_dir, "metric_files")).drop("variance")


def survey_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for each health survey feature, grouped by diagnosis."""
    labeled_df = read_table(spark, data_dir, "health_survey").where(
        F.col(HEALTH_LABEL).isNotNull()
    )
    answers = labeled_df.unpivot(
        HEALTH_LABEL, list(HEALTH_FEATURES), "feature", "answer"
    )
    return describe(answers, "answer", [HEALTH_LABEL, "feature"])


def age_frequency_table(
    spark: SparkSession, data_dir: str, width: int = 5
) -> DataFrame:
    """Compute a histogram of customer ages."""
    return frequency_table(read_table(spark, data_dir, "store_metrics"), "edad", width)


def store_delivery_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of delivery times per store."""
    records = read_table(spark, data_dir, "store_metrics").where("store_id IS NOT NULL")
    return box_summary(records, "tiempo_entrega", ["store_id"])


def delivery_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated deliveries outside the global IQR fences, with their occurrence count in ``copies``."""
    deliveries = read_table(spark, data_dir, "store_metrics").select(
        "record_id", "store_id", "tiempo_entrega"
    )
    outliers_df = outliers(deliveries, "tiempo_entrega")
    return outliers_df.groupBy(*outliers_df.columns).agg(F.count("*").alias("copies"))


def invoice_value_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of invoice totals per country and month."""
    lines = valid_sales(spark, data_dir).where("country IS NOT NULL")
    invoices = lines.groupBy("country", "invoice_no").agg(
        F.round(F.sum("total_price"), 2).alias("amount"),
        period_start(F.min("invoice_date"), "month").alias("month"),
    )
    return box_summary(invoices, "amount", ["country", "month"])


def ad_sales_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of the advertising vs. sales scatter plot."""
    points = scatter_points(
        read_table(spark, data_dir, "store_metrics"), "ads", "ventas"
    )
    return points.withColumnsRenamed({"ads": "advertising", "ventas": "takings"})


def ad_sales_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of advertising vs. sales, for when there are too many points to plot."""
    bins = scatter_density(
        read_table(spark, data_dir, "store_metrics"),
        "ads",
        "ventas",
        x_width=1,
        y_width=5,
    )
    return bins.withColumnsRenamed({"x_from": "ads_from", "y_from": "takings_from"})


def ad_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and linear regression of sales on advertising for each store."""
    records = read_table(spark, data_dir, "store_metrics").where("store_id IS NOT NULL")
    return fit_linear_trend(records, "ads", "ventas", ["store_id"])


def approx_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate box plot statistics of line totals per month and overall (``period`` is ``all``)."""
    # Encode periods as integers (e.g. 202501, or 0 for overall) and format them only after aggregation.
    periods = F.expr(
        "explode(array(100 * year(invoice_date) + month(invoice_date), 0))"
    )
    stats = approximate_box_summary(
        valid_sales(spark, data_dir).withColumn("period", periods),
        "total_price",
        ["period"],
    )
    label = F.expr(
        "IF(period = 0, 'all', format_string('%04d-%02d', period DIV 100, period % 100))"
    )
    return stats.withColumn("period", label)


def approx_top_products(
    spark: SparkSession, data_dir: str, share: float = 0.01, error: float = 0.002
) -> DataFrame:
    """Estimate which products appear on at least ``share`` of each country's invoice lines."""
    lines = purchases(spark, data_dir).where("country IS NOT NULL")
    heavy_hitters = find_heavy_hitters(lines, "description", ["country"], share, error)
    return heavy_hitters.withColumnsRenamed(
        {"estimate": "lines", "total": "country_lines"}
    )


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct customers and invoices by country, month, both and overall, from persisted ``sketches``."""
    keys = ["country", "month"]
    id_cols = {"customers": "customer_id", "invoices": "invoice_no"}
    lines = valid_sales(spark, data_dir).where("country IS NOT NULL")
    sketches = build_distinct_sketches(
        lines.withColumn("month", period_start(F.col("invoice_date"), "month")),
        keys,
        id_cols,
    )
    stored_sketches = write_table(
        sketches, resolve_output_dir(spark, output, "distinct-counts"), "sketches"
    )
    return roll_up_sketches(stored_sketches, keys, list(id_cols)).withColumn(
        "month", month_label(F.col("month"))
    )
