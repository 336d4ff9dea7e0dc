"""Jobs that write RFM tables from invoice lines or branch exports, and monthly RFM snapshots."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.errors import require_rows
from tillscope.functions.dates import day
from tillscope.operators.cleaning import clean_segmentation_lines
from tillscope.operators.exports import (
    MALFORMED_LINE,
    parse_exports,
    quarantine,
    filter_valid_lines,
)
from tillscope.operators.rfm import (
    RFM_COLUMNS,
    aggregate_customer_totals,
    rfm,
    rfm_snapshots,
    with_recency,
)
from tillscope.session import run_concurrently, stage
from tillscope.sources.inputs import Source, conform_to_schema, open_source
from tillscope.sources.storage import overwrite_partitions, write_table

_log = logging.getLogger(__name__)

NO_VALID_LINES_MESSAGE = "no valid invoice line remains after cleaning"
_RFM_SCHEMA = "customer_id bigint, recency bigint, frequency bigint, monetary double"


def store_rfm(lines: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``rfm`` table with one row per customer. Fails without modifying it if no line is valid."""
    return write_table(
        require_rows(rfm(clean_segmentation_lines(lines)), NO_VALID_LINES_MESSAGE),
        output,
        "rfm",
    )


def read_rfm(spark: SparkSession, source: Source) -> DataFrame:
    """Read a stored RFM table, failing if it is empty or is missing the key or a metric column."""
    rfm_df = conform_to_schema(
        open_source(spark, source, _RFM_SCHEMA), _RFM_SCHEMA, required=RFM_COLUMNS
    )
    return require_rows(rfm_df, "the stored RFM table is empty")


def store_rfm_of_exports(files: DataFrame, output: str) -> DataFrame:
    """Write the ``rfm`` table from branch exports. ``proxy_lines`` counts unpriced lines, which default to 1.0.

    Also writes ``clean_lines``, ``skipped_files`` with each file's missing columns, and ``quarantine`` with the
    malformed lines.
    """
    parsed = stage(parse_exports(files), "parsed_exports")
    valid_lines = filter_valid_lines(parsed)
    rejected = quarantine(parsed)
    totals = aggregate_customer_totals(
        valid_lines, proxy_lines=F.count_if(~F.col("priced"))
    )
    is_malformed = F.col("reason") == MALFORMED_LINE
    rfm_df, skipped_count, *_ = run_concurrently(
        files.sparkSession,
        lambda: write_table(with_recency(totals).drop("last_purchase"), output, "rfm"),
        lambda: write_table(
            rejected.where(~is_malformed).drop("line_no", "line"),
            output,
            "skipped_files",
        ).count(),
        lambda: write_table(
            rejected.where(is_malformed).drop("missing_columns"), output, "quarantine"
        ),
        lambda: write_table(valid_lines, output, "clean_lines"),
    )
    _log.info("%d files were skipped; see %s/skipped_files", skipped_count, output)
    return rfm_df


def store_monthly_rfm(
    lines: DataFrame, output: str, months: Sequence[date] = ()
) -> DataFrame:
    """Write ``rfm_snapshots`` partitioned by month. If ``months`` is given, overwrite only those partitions."""
    snapshots = rfm_snapshots(clean_segmentation_lines(lines), "month")
    if months:
        selected_snapshots = snapshots.where(F.col("month").isin(*map(day, months)))
        return overwrite_partitions(
            selected_snapshots, output, "rfm_snapshots", ["month"]
        )
    return write_table(snapshots, output, "rfm_snapshots", ["month"])
