"""RFM metrics and segment sizes, updated as invoice lines arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillscope.operators.cleaning import clean_segmentation_lines
from tillscope.operators.rfm import with_recency
from tillscope.operators.segments import SegmentModel, segment_sizes
from tillscope.sources.state import BatchStore, KeyedTable, StagedWrite
from tillscope.streaming.runner import is_new_in_batch, start, with_batch_time

# Spark's state store holds each customer's cumulative spend. It never decreases, so the maximum is the latest value.
CUSTOMERS = KeyedTable(
    "customers",
    ["customer_id"],
    {"last_purchase": F.max, "frequency": F.sum, "monetary": F.max},
)
SEGMENT_SIZES = "segment_sizes"


def _running_totals(lines: DataFrame) -> DataFrame:
    """Compute customer and invoice totals in one stateful aggregation. Invoice-level rows identify new invoices."""
    return (
        with_batch_time(clean_segmentation_lines(lines))
        .groupingSets(
            [["customer_id"], ["customer_id", "invoice_no"]],
            "customer_id",
            "invoice_no",
        )
        .agg(
            F.max("invoice_date").alias("last_purchase"),
            F.sum("total_price").alias("monetary"),
            is_new_in_batch().alias("is_new"),
        )
    )


def _stage_customers(store: BatchStore, updates: DataFrame) -> StagedWrite:
    is_new_invoice = F.col("invoice_no").isNotNull() & F.col("is_new")
    return store.stage(
        CUSTOMERS,
        CUSTOMERS.fold(updates.withColumn("frequency", is_new_invoice.cast("int"))),
    )


def track_customers(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each batch's changed customers into ``CUSTOMERS``."""

    def process_batch(store: BatchStore, batch_df: DataFrame, batch_id: int) -> None:
        store.commit(batch_id, _stage_customers(store, batch_df))

    return start(_running_totals(lines), output, process_batch, interval)


def current_rfm(store: BatchStore) -> DataFrame:
    """Return the RFM table as of the last batch. Recency is recomputed for inactive customers too."""
    return with_recency(store.read(CUSTOMERS))


def track_segment_sizes(
    lines: DataFrame, output: str, model: SegmentModel, interval: str | None = None
) -> StreamingQuery:
    """Update ``CUSTOMERS`` and recompute ``SEGMENT_SIZES`` with ``model`` after each batch.

    All customers are rescored each time, because any newer sale can change an inactive customer's segment.
    """

    def process_batch(store: BatchStore, batch_df: DataFrame, batch_id: int) -> None:
        staged_customers = _stage_customers(store, batch_df)
        sizes = segment_sizes(with_recency(store.preview(staged_customers)), model)
        store.commit(
            batch_id, staged_customers, store.stage(SEGMENT_SIZES, sizes, replaces=True)
        )

    return start(_running_totals(lines), output, process_batch, interval)
