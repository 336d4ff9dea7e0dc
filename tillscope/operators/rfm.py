"""Recency, frequency and monetary value (RFM) of customers, from ``clean_segmentation_lines``.

Recency is 1 plus the whole 24-hour periods from a customer's last purchase to the latest purchase
in the dataset. Frequency counts their distinct invoices and monetary sums their line totals.

Lines are always pre-aggregated by customer and invoice to limit skew: a marketplace account is
spread across tasks by invoice, and its final aggregation receives one partial row from each task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.dates import timestamp_literal, period_start, whole_days
from tillscope.operators.cleaning import (
    IDENTITY_RULES,
    PRICE_RULES,
    line_total,
    passes_rules,
)
from tillscope.operators.joins import lookup_join, with_summary
from tillscope.session import checkpoint, checkpoint_with_metrics

MEASURES = ("recency", "frequency", "monetary")
RFM_COLUMNS = ("customer_id", *MEASURES)


def recency(last_purchase: Column, overall_last: Column) -> Column:
    """Return the whole days from ``last_purchase`` to ``overall_last``, plus 1."""
    return whole_days(last_purchase, overall_last) + 1


def aggregate_customer_totals(
    lines: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Aggregate ``last_purchase``, ``frequency``, ``monetary`` and any ``extra_aggs`` per customer."""
    return lines.groupBy(*by, "customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("total_price").alias("monetary"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def with_recency(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``recency`` to ``aggregate_customer_totals`` output. The totals are checkpointed, so reuse is cheap."""
    if by:
        totals = checkpoint(totals)
        totals = lookup_join(
            totals,
            totals.groupBy(*by).agg(F.max("last_purchase").alias("overall_last")),
            by,
        )
        overall_last = F.col("overall_last")
    else:
        totals, metrics = checkpoint_with_metrics(
            totals, last=F.max("last_purchase").cast("string")
        )
        overall_last = timestamp_literal(metrics["last"])
    leading_columns = [*by, "customer_id", "last_purchase"]
    trailing_columns = [
        name
        for name in totals.columns
        if name not in (*leading_columns, "overall_last")
    ]
    return totals.select(
        *leading_columns,
        recency(F.col("last_purchase"), overall_last).alias("recency"),
        *trailing_columns,
    )


def rfm(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the RFM table in one scan. Recency is relative to the latest purchase in each ``by`` group."""
    return with_recency(aggregate_customer_totals(lines, by), by).drop("last_purchase")


def rfm_of_stored(lines: DataFrame) -> DataFrame:
    """Compute ``rfm`` for lines stored as Parquet. Rescanning the date column avoids checkpointing the totals."""
    overall_last = lines.agg(F.max("invoice_date")).scalar()
    return (
        aggregate_customer_totals(lines)
        .withColumn("recency", recency(F.col("last_purchase"), overall_last))
        .select(*RFM_COLUMNS)
    )


def drop_net_refund_customers(rfm_df: DataFrame) -> DataFrame:
    """Drop customers whose refunds exceed their spend, with a tolerance for rounding error."""
    return rfm_df.where(F.col("monetary") >= -1e-6)


def compute_current_and_prior_rfm(lines: DataFrame, cutoff: str) -> DataFrame:
    """Compute the RFM table and each ``earlier_<measure>`` from the lines before ``cutoff``, in one scan."""
    before_cutoff = F.col("invoice_date") < timestamp_literal(cutoff)
    invoices = lines.groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.sum("total_price").alias("monetary"),
        F.max(F.when(before_cutoff, F.col("invoice_date"))).alias(
            "earlier_last_purchase"
        ),
        F.sum(F.when(before_cutoff, F.col("total_price"))).alias("earlier_monetary"),
    )
    totals, metrics = checkpoint_with_metrics(
        invoices.groupBy("customer_id").agg(
            F.max("last_purchase").alias("last_purchase"),
            F.count("*").alias("frequency"),
            F.sum("monetary").alias("monetary"),
            F.max("earlier_last_purchase").alias("earlier_last_purchase"),
            F.count("earlier_last_purchase").alias("earlier_frequency"),
            F.sum("earlier_monetary").alias("earlier_monetary"),
        ),
        now=F.max("last_purchase").cast("string"),
        then=F.max("earlier_last_purchase").cast("string"),
    )
    return totals.withColumns(
        {
            "recency": recency(
                F.col("last_purchase"), timestamp_literal(metrics["now"])
            ),
            "earlier_recency": recency(
                F.col("earlier_last_purchase"), timestamp_literal(metrics["then"])
            ),
        }
    )


def rfm_snapshots(lines: DataFrame, unit: str) -> DataFrame:
    """Compute an RFM snapshot as of the end of each ``month`` or ``quarter`` that has a sale.

    The period's start date is in a column named ``unit``. Lines are scanned once. A customer's running
    totals are then forward-filled until the next period in which they buy.
    """
    activity = checkpoint(_activity_by_period(lines, unit))
    # The calendar and each customer's window hold at most one entry per period.
    calendar = (
        activity.groupBy("period")
        .agg(F.max("last_purchase").alias("overall_last"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct(F.col("period").alias(unit), "overall_last"))
            ).alias("calendar")
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    running_totals = activity.withColumns(
        {
            "next_period": F.lead("period").over(customer_window),
            "frequency": F.sum("new_invoices").over(customer_window),
            "monetary": F.sum("spent").over(customer_window),
        }
    )
    start_pos = f"int(array_position(calendar.{unit}, period))"
    end_pos = f"coalesce(int(array_position(calendar.{unit}, next_period)), size(calendar) + 1)"
    return (
        with_summary(running_totals, calendar)
        .selectExpr(
            *running_totals.columns,
            f"inline(slice(calendar, {start_pos}, {end_pos} - {start_pos}))",
        )
        .withColumn("recency", recency(F.col("last_purchase"), F.col("overall_last")))
        .select(unit, *RFM_COLUMNS)
    )


def _activity_by_period(lines: DataFrame, unit: str) -> DataFrame:
    """Aggregate activity per customer and ``period``. An invoice counts as new only in its earliest period."""
    is_new = F.col("period") == F.min("period").over(
        Window.partitionBy("customer_id", "invoice_no")
    )
    return (
        lines.groupBy(
            "customer_id",
            "invoice_no",
            period_start(F.col("invoice_date"), unit).alias("period"),
        )
        .agg(
            F.max("invoice_date").alias("last_purchase"),
            F.sum("total_price").alias("spent"),
        )
        .withColumn("is_new", is_new)
        .groupBy("customer_id", "period")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            F.count_if("is_new").alias("new_invoices"),
            F.sum("spent").alias("spent"),
        )
    )


def aggregate_customer_totals_from_orders(
    lineitem: DataFrame, orders: DataFrame, part: DataFrame
) -> DataFrame:
    """Like ``aggregate_customer_totals``, but from a warehouse's separate line, order and product tables.

    Lines are aggregated per order before the join to orders, which makes that join one-to-one.
    """
    prices = part.select(
        F.col("p_partkey").alias("product"), F.col("p_retailprice").alias("unit_price")
    )
    items = lineitem.selectExpr(
        "l_orderkey AS invoice_no", "l_partkey AS product", "l_quantity AS quantity"
    )
    priced_items = lookup_join(
        items.where(PRICE_RULES["bad_quantity"]),
        prices.where(PRICE_RULES["bad_price"]),
        ["product"],
    )
    headers = orders.selectExpr(
        "o_orderkey AS invoice_no",
        "o_custkey AS customer_id",
        "o_orderdate AS invoice_date",
    )
    return (
        priced_items.groupBy("invoice_no")
        .agg(F.sum(line_total()).alias("total_price"))
        .join(headers.where(passes_rules(IDENTITY_RULES)), "invoice_no")
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_purchase"),
            F.count("*").alias("frequency"),
            F.sum("total_price").alias("monetary"),
        )
    )
