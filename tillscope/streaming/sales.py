"""Clean invoice lines and branch exports as they arrive, and maintain running daily totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillscope.incremental.exports import QUARANTINE, stage_exports
from tillscope.operators.cleaning import (
    SEGMENTATION_RULES,
    first_failed_rule,
    clean_segmentation_lines,
)
from tillscope.operators.exports import quarantine, filter_valid_lines
from tillscope.session import run_concurrently
from tillscope.sources.state import BatchStore, KeyedTable
from tillscope.streaming.runner import start

CLEAN_LINES = "clean_lines"
DAILY_TOTALS = KeyedTable(
    "daily_totals", ["day"], {"lines": F.sum, "total_price": F.sum}
)
COUNTRY_TOTALS = KeyedTable(
    "country_totals",
    ["day", "country"],
    {
        "lines": F.sum,
        "total_price": F.sum,
        "late_lines": F.sum,
        "late_total_price": F.sum,
    },
)


def _with_totals_columns(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {"day": F.col("invoice_date").cast("date"), "lines": F.lit(1)}
    )


def clean_lines(
    lines: DataFrame, output: str, late_days: int = 7, interval: str | None = None
) -> StreamingQuery:
    """Append valid lines to ``CLEAN_LINES`` and invalid lines to ``QUARANTINE``, and update ``COUNTRY_TOTALS``.

    Lines loaded more than ``late_days`` after the sale are included in the totals and also reported separately.
    """

    def process_batch(store: BatchStore, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = clean_segmentation_lines(batch_df)
        invalid_df = batch_df.withColumn(
            "reason", first_failed_rule(SEGMENTATION_RULES)
        ).where("reason IS NOT NULL")
        is_late = F.expr(f"loaded_at - invoice_date > INTERVAL {late_days} DAYS")
        totals = _with_totals_columns(
            valid_df.where("country IS NOT NULL")
        ).withColumns(
            {
                "late_lines": is_late.cast("int"),
                "late_total_price": F.when(is_late, F.col("total_price")).otherwise(
                    0.0
                ),
            }
        )
        staged = run_concurrently(
            store.spark,
            lambda: store.stage(CLEAN_LINES, valid_df),
            lambda: store.stage(QUARANTINE, invalid_df),
            lambda: store.stage(COUNTRY_TOTALS, COUNTRY_TOTALS.fold(totals)),
        )
        store.commit(batch_id, *staged)

    return start(lines, output, process_batch, interval)


def ingest_files(
    files: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Load each distinct export once into ``CLEAN_LINES`` and ``QUARANTINE``, and update ``DAILY_TOTALS``."""

    def process_batch(store: BatchStore, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df, staged_exports = stage_exports(store, batch_df)
        staged = run_concurrently(
            store.spark,
            lambda: store.stage(CLEAN_LINES, filter_valid_lines(parsed_df)),
            lambda: store.stage(QUARANTINE, quarantine(parsed_df)),
            lambda: store.stage(
                DAILY_TOTALS,
                DAILY_TOTALS.fold(_with_totals_columns(filter_valid_lines(parsed_df))),
            ),
        )
        store.commit(batch_id, staged_exports, *staged)

    return start(files, output, process_batch, interval)
