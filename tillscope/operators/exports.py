"""Parsing and validation of branch exports: CSV files of invoice lines whose schema varies by file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.csv_text import header_index
from tillscope.operators.cleaning import (
    IDENTITY_COLUMNS,
    IDENTITY_RULES,
    PRICE_RULES,
    SALES_COLUMNS,
    line_total,
    passes_rules,
    typed_sales_columns,
)
from tillscope.operators.sheets import parse_sheet_lines

# Maps each sales column to its header in an export file.
EXPORT_HEADERS = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
}
LINE_COLUMNS = ("file_id", "line_no", *SALES_COLUMNS, "total_price")
MALFORMED_LINE = "malformed_line"


def _missing_columns() -> Column:
    required_headers = F.lit([EXPORT_HEADERS[name] for name in IDENTITY_COLUMNS])
    return F.array_except(required_headers, F.coalesce("header", F.array()))


def _is_priced() -> Column:
    has_quantity, has_price = (
        F.array_contains("header", EXPORT_HEADERS[name])
        for name in ("quantity", "unit_price")
    )
    return F.coalesce(has_quantity & has_price, F.lit(False))


def validate_exports(files_df: DataFrame) -> DataFrame:
    """Return each file's ``status``, missing required columns, and counts of data lines and malformed lines."""
    counts_df = (
        parse_sheet_lines(
            files_df,
            is_empty=F.isnull("header"),
            missing_columns=_missing_columns(),
            priced=_is_priced(),
        )
        .groupBy("file_id", "is_empty", "missing_columns", "priced")
        .agg(
            F.count("line_no").alias("data_lines"),
            F.count("fields").alias("well_formed"),
        )
    )
    status = (
        F.when(F.col("is_empty"), "empty")
        .when(F.size("missing_columns") > 0, "missing_columns")
        .when(F.col("well_formed") == 0, "no_rows")
        .when(~F.col("priced"), "proxy")
        .otherwise("ok")
    )
    malformed_count = F.expr("data_lines - well_formed AS malformed_lines")
    return counts_df.select(
        "file_id",
        status.alias("status"),
        "missing_columns",
        "data_lines",
        malformed_count,
    )


def parse_exports(files_df: DataFrame) -> DataFrame:
    """Parse every line into typed columns, and set a rejection ``reason`` on those that cannot be loaded.

    A missing quantity or price column defaults to 1.0, and that file's lines get a total of 1.0 and are not
    ``priced``. The result is the input to ``filter_loadable_lines``, ``filter_valid_lines`` and ``quarantine``.
    """
    header_indices = {
        f"{name}_at": header_index(F.col("header"), header)
        for name, header in EXPORT_HEADERS.items()
    }
    raw_cols = {name: F.expr(f"get(fields, {name}_at)") for name in EXPORT_HEADERS}
    for name in ("quantity", "unit_price"):
        raw_cols[name] = F.when(F.isnull(f"{name}_at"), "1").otherwise(raw_cols[name])
    reason = (
        F.when(F.isnull("header"), "empty")
        .when(F.size("missing_columns") > 0, "missing_columns")
        .when(F.isnull("line_no"), "no_rows")
        .when(F.isnull("fields"), MALFORMED_LINE)
    )
    return (
        parse_sheet_lines(
            files_df,
            missing_columns=_missing_columns(),
            priced=_is_priced(),
            **header_indices,
        )
        .withColumns(raw_cols | {"reason": reason})
        .withColumns(typed_sales_columns(SALES_COLUMNS))
        .withColumn("total_price", F.when(F.col("priced"), line_total()).otherwise(1.0))
        .withColumn("line", F.when(F.col("reason") == MALFORMED_LINE, F.col("line")))
        .select(*LINE_COLUMNS, "priced", "reason", "missing_columns", "line")
    )


def filter_loadable_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed lines of accepted files, without validating their values."""
    return parsed_df.where("reason IS NULL").select(*LINE_COLUMNS, "priced")


def is_valid_sale() -> Column:
    """Return a predicate for valid sales. Quantity and price are checked only on ``priced`` lines."""
    return passes_rules(IDENTITY_RULES) & (~F.col("priced") | passes_rules(PRICE_RULES))


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the loadable lines that are valid sales."""
    return filter_loadable_lines(parsed_df).where(is_valid_sale())


def quarantine(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected records with their reasons: one row per malformed line and one per rejected file."""
    is_malformed = F.col("reason") == MALFORMED_LINE
    is_rejected_first_row = F.col("reason").isNotNull() & (
        F.coalesce("line_no", F.lit(1)) == 1
    )
    return parsed_df.where(is_malformed | is_rejected_first_row).select(
        "file_id",
        "reason",
        "missing_columns",
        F.when(is_malformed, F.col("line_no")).alias("line_no"),
        "line",
    )
