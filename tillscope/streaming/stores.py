"""Delivery alerts and rolling age statistics from a stream of store records.

Rows with the same ``record_id`` are duplicates and are counted once, however far apart they arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillscope.functions.dates import timestamp_literal, period_start
from tillscope.functions.numeric import is_finite, truncate
from tillscope.operators.joins import Lookup, lookup_join
from tillscope.operators.statistics import find_outliers, describe, compute_fences
from tillscope.session import checkpoint
from tillscope.sources.state import BatchStore, KeyedTable, newest
from tillscope.streaming.runner import deduplicate_stream, start

ALERTS = "alerts"
AGE_STATISTICS = ("n", "mean", "median", "mode", "variance")
PERIODS = KeyedTable(
    "periods",
    ["period_start"],
    dict.fromkeys(AGE_STATISTICS, newest) | {"batch": F.max},
)
_WEEKLY_AGES = KeyedTable("weekly_ages", ["week", "age"], {"records": F.sum})


def _filter_valid_deliveries(records: DataFrame) -> DataFrame:
    deliveries = records.select(
        "record_id", "store_id", "recorded_at", "tiempo_entrega"
    )
    return deliveries.where(
        F.col("store_id").isNotNull() & is_finite(F.col("tiempo_entrega"))
    )


def emit_delivery_alerts(
    records: DataFrame,
    history: DataFrame,
    since: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append deliveries recorded at or after ``since`` to ``ALERTS`` if they are outside their store's IQR fences.

    The fences are computed from ``history`` before ``since``. Only alerts are kept in streaming state.
    """
    baseline_df = (
        _filter_valid_deliveries(history)
        .where(F.col("recorded_at") < timestamp_literal(since))
        .distinct()
    )
    fence_lookup = Lookup.of(
        compute_fences(baseline_df, "tiempo_entrega", ["store_id"])
    )
    incoming_df = _filter_valid_deliveries(records).where(
        F.col("recorded_at") >= timestamp_literal(since)
    )
    joined_df = fence_lookup.select("store_id", "low_fence", "high_fence").attach(
        incoming_df,
        ["store_id"],
        work=fence_lookup.table.selectExpr("store_id", "n AS work"),
    )
    alerts = deduplicate_stream(
        find_outliers(joined_df, "tiempo_entrega"),
        [*incoming_df.columns, "side", "fence"],
    )

    def process_batch(store: BatchStore, batch_df: DataFrame, batch_id: int) -> None:
        store.commit(batch_id, store.stage(ALERTS, batch_df))

    return start(alerts, output, process_batch, interval)


def track_ages(
    records: DataFrame, output: str, weeks: int = 4, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``PERIODS``: statistics of buyers' integer ages in windows of ``weeks`` weeks starting each Monday.

    An exact median cannot be updated incrementally, so counts are stored by week and age,
    and the windows affected by a batch are recomputed from those counts.
    """
    ages = records.where(
        F.col("recorded_at").isNotNull() & is_finite(F.col("edad"))
    ).select(
        "record_id",
        period_start(F.col("recorded_at"), "week").alias("week"),
        truncate(F.col("edad")).alias("age"),
    )

    def explode_periods(df: DataFrame) -> DataFrame:
        period_starts = F.array(
            *(F.date_sub("week", 7 * week_offset) for week_offset in range(weeks))
        )
        return df.withColumn("period_start", F.explode(period_starts))

    def process_batch(store: BatchStore, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = checkpoint(
            _WEEKLY_AGES.fold(batch_df.withColumn("records", F.lit(1)))
        )
        staged = store.stage(_WEEKLY_AGES, batch_counts)
        affected_periods = (
            explode_periods(batch_counts).select("period_start").distinct()
        )
        counts = lookup_join(
            explode_periods(store.preview(staged)),
            affected_periods,
            ["period_start"],
            "left_semi",
        )
        statistics = describe(counts, "age", ["period_start"], weight="records")
        periods = statistics.select(
            "period_start", *AGE_STATISTICS, F.lit(batch_id).cast("long").alias("batch")
        )
        store.commit(batch_id, staged, store.stage(PERIODS, periods))

    return start(
        deduplicate_stream(ages, ages.columns), output, process_batch, interval
    )
