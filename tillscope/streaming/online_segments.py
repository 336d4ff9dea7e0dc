"""Online customer segmentation: centres are updated as lines arrive, and old behaviour decays exponentially.

Decay applies in two places with the same half-life, measured in event time (the time of sale):

- A purchase contributes less to its customer's frequency and monetary value as it ages.
- A centre is the weighted mean of its previous position and its current members, as in streaming k-means.

Segments are initialized from a given model and keep their IDs, so they stay comparable as they drift.
"""

from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillscope.functions.dates import day, elapsed_days, timestamp_literal, period_start
from tillscope.incremental.customers import (
    COUNTED_INVOICES,
    INVOICE_KEY,
    customer_lines,
)
from tillscope.operators.centres import Centres, KMeansIteration, move_centres
from tillscope.operators.joins import lookup_join
from tillscope.operators.rfm import recency
from tillscope.operators.segments import CENTRE_SCHEMA, SCALED_COLUMNS, SegmentModel
from tillscope.session import run_concurrently, stage
from tillscope.sources.state import BatchStore, KeyedTable, newest
from tillscope.streaming.runner import start

CENTRE_HISTORY = "centre_history"
# A profile's metrics are decayed up to ``as_of``, the event time of the last batch that included the customer.
_PROFILE_COLUMNS = ("customer_id", "last_purchase", "frequency", "monetary", "as_of")
PROFILES = KeyedTable(
    "profiles",
    ["customer_id"],
    {**dict.fromkeys(_PROFILE_COLUMNS[1:], newest), "batch": F.max},
)
_HISTORY_SCHEMA = f"step int, as_of timestamp_ntz, segment int, customers bigint, weight double, {CENTRE_SCHEMA}"


@dataclass(frozen=True)
class _Drift:
    """Streaming k-means state after ``steps`` updates. ``clock`` is the event time of the latest update."""

    centres: Centres
    weights: list[float]
    members: list[int]
    steps: int = 0
    clock: str | None = None

    def share_kept(self, until: str, half_life_days: float) -> float:
        """Return the decay factor for the time between ``clock`` and ``until``."""
        elapsed = datetime.fromisoformat(until) - datetime.fromisoformat(
            self.clock or until
        )
        return 0.5 ** (elapsed / timedelta(days=half_life_days))

    def toward(
        self, target: KMeansIteration, as_of: str, decay_factor: float
    ) -> "_Drift":
        """Return a new state with each centre moved toward its cluster mean.

        Current members replace the weight lost to decay since the last update, so the rate of drift
        depends on the half-life rather than on batch frequency.
        """
        centres, weights = [], []
        for centre, weight, mean, size in zip(
            self.centres, self.weights, target.centres, target.members, strict=True
        ):
            added_weight = size * (1 - decay_factor) if self.steps else size
            weights.append(weight * decay_factor + added_weight)
            learning_rate = added_weight / weights[-1] if added_weight else 0.0
            centres.append(
                [
                    old + learning_rate * (new - old)
                    for old, new in zip(centre, mean, strict=True)
                ]
            )
        return _Drift(centres, weights, target.members, self.steps + 1, as_of)

    def rows(self) -> list[tuple]:
        """Return one ``CENTRE_HISTORY`` row per segment."""
        as_of = datetime.fromisoformat(self.clock)
        return [
            (
                self.steps,
                as_of,
                segment,
                self.members[segment],
                self.weights[segment],
                *centre,
            )
            for segment, centre in enumerate(self.centres)
        ]


def track_online_segments(
    lines: DataFrame,
    output: str,
    model: SegmentModel,
    half_life_days: float = 365,
    replay_unit: str = "quarter",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain decayed customer ``PROFILES`` and append the centres to ``CENTRE_HISTORY`` after each update.

    A batch normally makes one update. A batch that spans a backlog makes one per ``replay_unit`` of
    ``loaded_at``, so the history is replayed in order rather than collapsed into a single update.
    Each update reads every profile, since all customers drift, but only customers in the batch are written.
    """
    initial_state = _Drift(
        model.centres, [0.0] * len(model.centres), [0] * len(model.centres)
    )

    def process_batch(store: BatchStore, batch_df: DataFrame, batch_id: int) -> None:
        sales = _aggregate_invoice_sales(store, batch_df, replay_unit)
        stored_df = (
            store.read(PROFILES) if store.has(PROFILES) else sales.limit(0)
        ).select(*_PROFILE_COLUMNS)
        state, history = _Drift(**store.facts.get("drift", asdict(initial_state))), []
        for period, last_sale in sorted(
            sales.groupBy("period").agg(F.max("last_purchase").cast("string")).collect()
        ):
            as_of = max(last_sale, state.clock or last_sale)
            profiles = _compute_decayed_profiles(
                stored_df,
                sales.where(F.col("period") <= day(period)),
                as_of,
                half_life_days,
            )
            points = model.locate(
                profiles.withColumn(
                    "recency", recency(F.col("last_purchase"), timestamp_literal(as_of))
                )
            )
            target = move_centres(points, SCALED_COLUMNS, state.centres)
            state = state.toward(target, as_of, state.share_kept(as_of, half_life_days))
            history += state.rows()
        affected_df = lookup_join(
            stored_df,
            sales.select("customer_id").distinct(),
            ["customer_id"],
            "left_semi",
        )
        updated_df = _compute_decayed_profiles(
            affected_df, sales, state.clock, half_life_days
        ).withColumn("batch", F.lit(batch_id))
        staged = run_concurrently(
            store.spark,
            lambda: store.stage(PROFILES, updated_df),
            lambda: store.stage(
                COUNTED_INVOICES, sales.where("frequency > 0").select(*INVOICE_KEY)
            ),
            lambda: store.stage_rows(CENTRE_HISTORY, history, _HISTORY_SCHEMA),
        )
        store.commit(batch_id, *staged, drift=asdict(state))

    return start(customer_lines(lines), output, process_batch, interval)


def _aggregate_invoice_sales(
    store: BatchStore, lines: DataFrame, unit: str
) -> DataFrame:
    """Aggregate spend and last sale time by load ``period`` and invoice. A new invoice's first row has ``frequency`` 1.

    Sale time is capped at load time; otherwise one mistyped future year would permanently decay all other data.
    """
    period = period_start(F.col("loaded_at"), unit).alias("period")
    sales = lines.groupBy(period, *INVOICE_KEY).agg(
        F.max(F.least("invoice_date", "loaded_at")).alias("last_purchase"),
        F.sum("total_price").alias("monetary"),
    )
    if store.has(COUNTED_INVOICES):
        sales = sales.unionByName(
            store.read_near(COUNTED_INVOICES, lines), allowMissingColumns=True
        )
    invoice_window = Window.partitionBy(*INVOICE_KEY).orderBy(
        F.asc_nulls_first("period")
    )
    is_first_row = (F.row_number().over(invoice_window) == 1).cast("double")
    flagged_sales = sales.withColumns(
        {"frequency": is_first_row, "as_of": F.col("last_purchase")}
    )
    return stage(flagged_sales.where("period IS NOT NULL"), "sales")


def _compute_decayed_profiles(
    profiles: DataFrame, sales: DataFrame, as_of: str | None, half_life_days: float
) -> DataFrame:
    """Merge new sales into the existing profiles, decaying each row by its age at ``as_of``."""
    decay_factor = F.pow(
        0.5, elapsed_days(F.col("as_of"), timestamp_literal(as_of)) / half_life_days
    )
    return (
        profiles.unionByName(sales.select(*_PROFILE_COLUMNS))
        .groupBy("customer_id")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            *(
                F.sum(F.col(name) * decay_factor).alias(name)
                for name in ("frequency", "monetary")
            ),
            timestamp_literal(as_of).alias("as_of"),
        )
    )
