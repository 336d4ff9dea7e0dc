"""Ingestion queries that validate, parse and clean invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.incremental.exports import LINES, load_exports
from tillscope.jobs.uploads import clean_uploads, load_strictly
from tillscope.operators.cleaning import (
    BASKET_RULES,
    SALES_COLUMNS,
    SEGMENTATION_RULES,
    TYPED_FIELD_PARSERS,
    build_cleaning_funnel,
    paid_lines,
    parse_sales_text,
)
from tillscope.operators.exports import validate_exports
from tillscope.operators.sheets import infer_column_types
from tillscope.session import resolve_output_dir
from tillscope.sources.csv_files import read_csv, write_csv
from tillscope.sources.inputs import read_sales
from tillscope.sources.state import BatchStore
from tillscope.sources.storage import write_table
from tillscope.sources.tables import read_table, table_path


def segmentation_clean_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse manually entered invoice lines and return the valid sales with line totals."""
    return clean_uploads(
        spark,
        table_path(data_dir, "invoice_uploads"),
        resolve_output_dir(spark, output, "clean-uploads"),
    )


def basket_clean_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Filter to paid invoice lines with a customer ID and write them with line totals."""
    lines_df = paid_lines(
        read_sales(spark, table_path(data_dir, "invoice_lines"))
    ).drop("loaded_at")
    return write_table(
        lines_df, resolve_output_dir(spark, output, "paid-lines"), "clean_lines"
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped by each segmentation and basket cleaning rule."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    return build_cleaning_funnel(
        lines_df, {"segmentation": SEGMENTATION_RULES, "basket": BASKET_RULES}
    )


def upload_field_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each upload's date, numeric fields and customer ID, and list the fields that failed to parse."""
    parsed_df = parse_sales_text(read_table(spark, data_dir, "invoice_uploads"))
    return parsed_df.select(
        "upload_id",
        *TYPED_FIELD_PARSERS,
        F.map_keys("unreadable").alias("unreadable_fields")
    )


def strict_parse_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all parse errors in the uploads, publishing the uploads only if there are none."""
    output_dir = resolve_output_dir(spark, output, "strict-uploads")
    return load_strictly(
        spark, table_path(data_dir, "invoice_uploads"), output_dir
    ).offences


def invoice_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each branch export for required columns, prices and well-formed rows."""
    return validate_exports(read_table(spark, data_dir, "invoice_files"))


def invoice_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the branch exports into a single table of typed invoice lines."""
    store = BatchStore(spark, resolve_output_dir(spark, output, "exports"))
    load_exports(store, read_table(spark, data_dir, "invoice_files"))
    return store.read(LINES)


def invoice_file_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types to help detect schema drift."""
    return infer_column_types(read_table(spark, data_dir, "invoice_files"))


def invoice_csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the invoice lines to CSV and read them back."""
    lines_df = read_table(spark, data_dir, "invoice_lines").select(*SALES_COLUMNS)
    path = write_csv(
        lines_df, resolve_output_dir(spark, output, "hand-off"), "invoice_lines"
    )
    return read_csv(spark, path, lines_df.schema)
