"""Incrementally maintained RFM table.

Recency is not persisted, because any new purchase changes it for every customer. It is derived from
``last_purchase`` at read time, so a batch writes only the customers that appear in it.
"""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.cleaning import clean_segmentation_lines
from tillscope.operators.rfm import with_recency
from tillscope.sources.state import BatchStore, KeyedTable, SortedTable

CUSTOMERS = KeyedTable(
    "customers",
    ["customer_id"],
    {"last_purchase": F.max, "frequency": F.sum, "monetary": F.sum},
)
COUNTED_INVOICES = SortedTable("counted_invoices", "invoice_no")
INVOICE_KEY = ("customer_id", "invoice_no")


def customer_lines(lines: DataFrame) -> DataFrame:
    """Apply ``clean_segmentation_lines`` and select the columns needed for the RFM metrics."""
    return clean_segmentation_lines(lines).select(
        *INVOICE_KEY, "invoice_date", "total_price", "loaded_at"
    )


def merge_customers(
    store: BatchStore, lines: DataFrame, batch: int, **facts: Any
) -> None:
    """Upsert customer aggregates from one batch of ``customer_lines``. No-op if the batch is already committed.

    The keys of counted invoices are persisted, so an invoice split across batches increments frequency only once.
    """
    if batch <= store.last_batch:
        return
    staged_invoices = store.stage(
        COUNTED_INVOICES, store.unseen(COUNTED_INVOICES, lines.select(*INVOICE_KEY))
    )
    monetary_deltas = lines.selectExpr(
        "customer_id",
        "invoice_date AS last_purchase",
        "0L AS frequency",
        "total_price AS monetary",
    )
    frequency_deltas = store.rows_of(staged_invoices).selectExpr(
        "customer_id", "1L AS frequency"
    )
    updates = CUSTOMERS.fold(
        monetary_deltas.unionByName(frequency_deltas, allowMissingColumns=True)
    )
    store.commit(batch, staged_invoices, store.stage(CUSTOMERS, updates), **facts)


def stored_rfm(store: BatchStore) -> DataFrame:
    """Return ``last_purchase`` and the RFM metrics for every stored customer."""
    return with_recency(store.read(CUSTOMERS))
