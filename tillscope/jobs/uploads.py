"""Load manually entered invoice lines with lenient or strict validation."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.errors import require_columns, require_rows
from tillscope.operators.cleaning import (
    IDENTITY_COLUMNS,
    SALES_COLUMNS,
    parse_sales_text,
    clean_segmentation_lines,
    summarize_parse_errors,
)
from tillscope.session import checkpoint_with_metrics, run_concurrently, stage
from tillscope.sources.csv_files import write_csv
from tillscope.sources.inputs import Source, open_source, with_row_id
from tillscope.sources.storage import write_table

_log = logging.getLogger(__name__)

KEY = "upload_id"


@dataclass(frozen=True)
class StrictLoadResult:
    """The parse errors (``offences``) and, if there were none, the ``published`` table."""

    offences: DataFrame
    published: DataFrame | None


def _read_uploads(spark: SparkSession, source: Source) -> DataFrame:
    uploads_df = with_row_id(
        require_columns(open_source(spark, source), IDENTITY_COLUMNS), KEY
    )
    return uploads_df.select(
        KEY,
        *(
            F.col(name).cast("string")
            for name in SALES_COLUMNS
            if name in uploads_df.columns
        )
    )


def clean_uploads(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write valid lines to the CSV directory ``clean_lines``, with customer ids formatted as plain digits.

    Rows with an unparseable customer id are written to ``quarantine`` so they can be matched manually.
    Other invalid rows are dropped. If no row is valid, raises and leaves ``clean_lines`` unchanged.
    """
    parsed_df = stage(parse_sales_text(_read_uploads(spark, source)), "parsed_uploads")
    valid_df = clean_segmentation_lines(parsed_df.drop("unreadable")).withColumn(
        "customer_id", F.col("customer_id").cast("string")
    )
    quarantine_df = parsed_df.where(F.map_contains_key("unreadable", "customer_id"))
    run_concurrently(
        spark,
        lambda: write_csv(
            require_rows(valid_df, "no uploaded line is valid"), output, "clean_lines"
        ),
        lambda: write_table(quarantine_df, output, "quarantine"),
    )
    return valid_df


def load_strictly(spark: SparkSession, source: Source, output: str) -> StrictLoadResult:
    """Overwrite the ``typed_uploads`` table only if no date, number or id fails to parse."""
    parsed_df = parse_sales_text(_read_uploads(spark, source))
    errors_df, metrics = checkpoint_with_metrics(
        summarize_parse_errors(parsed_df, KEY), values=F.count("*")
    )
    if metrics["values"]:
        _log.warning(
            "upload refused: %d distinct values are unreadable", metrics["values"]
        )
        return StrictLoadResult(errors_df, None)
    return StrictLoadResult(
        errors_df, write_table(parsed_df.drop("unreadable"), output, "typed_uploads")
    )
