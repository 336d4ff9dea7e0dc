"""Quarterly chi-squared feature scores, updated as survey responses arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillscope.functions.dates import period_start
from tillscope.operators.selection import (
    class_totals,
    rank_features,
    filter_usable_rows,
)
from tillscope.sources.state import BatchStore, KeyedTable
from tillscope.streaming.runner import start

SCORES = "scores"


def track_feature_scores(
    responses: DataFrame,
    features: Sequence[str],
    label: str,
    output: str,
    top_k: int = 2,
    interval: str | None = None,
) -> StreamingQuery:
    """Overwrite ``SCORES`` after each batch. The state holds one row of totals per quarter and class."""
    valid_df = filter_usable_rows(responses, features, label).where(
        "submitted_at IS NOT NULL"
    )
    quarterly_df = valid_df.withColumn(
        "quarter", period_start(F.col("submitted_at"), "quarter")
    )
    # Cumulative counts never decrease, so the maximum is the latest value.
    totals_table = KeyedTable(
        "class_totals", ["quarter", label], dict.fromkeys(["rows", *features], F.max)
    )

    def process_batch(store: BatchStore, batch_df: DataFrame, batch_id: int) -> None:
        staged_totals = store.stage(totals_table, batch_df)
        scores = rank_features(
            store.preview(staged_totals), features, top_k, ["quarter"]
        ).drop("rank")
        store.commit(
            batch_id, staged_totals, store.stage(SCORES, scores, replaces=True)
        )

    return start(
        class_totals(quarterly_df, features, label, ["quarter"]),
        output,
        process_batch,
        interval,
    )
