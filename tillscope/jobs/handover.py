"""RFM job for CSV files whose cleaning and line totals were handled upstream."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.errors import require_rows
from tillscope.operators.cleaning import (
    IDENTITY_COLUMNS,
    IDENTITY_RULES,
    first_failed_rule,
)
from tillscope.operators.rfm import rfm, drop_net_refund_customers
from tillscope.session import run_concurrently, stage_with_metrics
from tillscope.sources.csv_files import FAULT, FILE, RECORD, CsvFiles
from tillscope.sources.inputs import conform_to_schema, fail_on_malformed_records
from tillscope.sources.storage import write_json, write_table

_log = logging.getLogger(__name__)

_SCHEMA = "invoice_no string, invoice_date timestamp_ntz, customer_id bigint, total_price double"
_FIELD_COUNT_ERRORS = ("too_many_fields", "too_few_fields")


@dataclass(frozen=True)
class StoredTotalsResult:
    """Outputs written by ``run_stored_totals``. ``report`` holds the counts of kept and dropped records."""

    rfm: DataFrame
    quarantine: DataFrame
    report: dict


def run_stored_totals(
    spark: SparkSession, source: CsvFiles | str, output: str, strict: bool = False
) -> StoredTotalsResult:
    """Write ``rfm``, ``quarantine`` and ``report.json`` from files whose headers and date formats may differ.

    Line amounts come from ``Total Price``: refunds are included and an empty total is 0. If a file lacks that column,
    its lines default to 1.0, as noted in the report. Invoice, date and customer are required. A record with the wrong
    field count is quarantined, or fails the run if ``strict``. Customers with negative net spend are excluded.
    """
    layouts = (source if isinstance(source, CsvFiles) else CsvFiles(source)).layouts(
        spark
    )
    drop_reason = F.coalesce(FAULT, first_failed_rule(IDENTITY_RULES))
    drop_count_exprs = {
        reason: F.count_if(drop_reason == reason)
        for reason in (*_FIELD_COUNT_ERRORS, *IDENTITY_RULES)
    }
    records, metrics = stage_with_metrics(
        reduce(DataFrame.unionByName, map(_with_total_price, layouts)),
        "records",
        kept=F.count_if(drop_reason.isNull()),
        valued_at_one=F.count_if(drop_reason.isNull() & ~F.col("has_total")),
        **drop_count_exprs,
    )
    has_malformed = any(metrics[reason] for reason in _FIELD_COUNT_ERRORS)
    malformed = records.dropna(subset=FAULT) if has_malformed else records.limit(0)
    if strict:
        fail_on_malformed_records(malformed)
    customers = require_rows(
        drop_net_refund_customers(rfm(records.where(drop_reason.isNull()))),
        "no customer remains",
    )
    rejected = malformed.select(FILE, FAULT, RECORD).toDF("file", "reason", "record")
    rfm_df, quarantine_df = run_concurrently(
        spark,
        lambda: write_table(customers, output, "rfm"),
        lambda: write_table(rejected, output, "quarantine"),
    )

    drop_counts = {
        reason: metrics[reason] for reason in drop_count_exprs if metrics[reason]
    }
    report = {
        "kept": metrics["kept"],
        "valued_at_one": metrics["valued_at_one"],
        "dropped": drop_counts,
    }
    _log.info("kept %(kept)d records and dropped %(dropped)s", report)
    if report["valued_at_one"]:
        _log.warning(
            "%(valued_at_one)d lines count as 1.0 each, since their files have no total column",
            report,
        )
    write_json(spark, f"{output}/report.json", report)
    return StoredTotalsResult(rfm_df, quarantine_df, report)


def _with_total_price(layout: DataFrame) -> DataFrame:
    typed = conform_to_schema(
        layout, _SCHEMA, required=IDENTITY_COLUMNS, carry=(FILE, FAULT, RECORD)
    )
    has_total = "total_price" in typed.columns
    total = F.zeroifnull("total_price") if has_total else F.lit(1.0)
    return typed.withColumns(
        {
            "invoice_no": F.trim("invoice_no"),
            "total_price": total,
            "has_total": F.lit(has_total),
        }
    )
