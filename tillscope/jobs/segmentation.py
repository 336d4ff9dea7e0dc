"""Customer segmentation jobs: cluster customers from invoice lines and compute metrics for choosing k."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.errors import require_rows
from tillscope.functions.dates import day
from tillscope.jobs.customers import NO_VALID_LINES_MESSAGE
from tillscope.operators.centres import (
    Centres,
    KMeansIteration,
    move_centres,
    assign_nearest_centre,
)
from tillscope.operators.cleaning import (
    first_failed_rule,
    lacks_amount_columns,
    clean_segmentation_lines,
    get_segmentation_rules,
)
from tillscope.operators.kmeans import KMeans, KMeansModel
from tillscope.operators.rfm import (
    RFM_COLUMNS,
    rfm,
    rfm_of_stored,
    rfm_snapshots,
    drop_net_refund_customers,
)
from tillscope.operators.segments import (
    CENTRE_SCHEMA,
    SCALED_COLUMNS,
    Z_SCORE_COLUMNS,
    SegmentModel,
    compute_k_selection_metrics,
    profiles,
    standardize_rfm,
    candidate_k_range,
)
from tillscope.session import run_concurrently, create_local_dataframe
from tillscope.sources.inputs import Source, read_sales, source_fingerprint
from tillscope.sources.models import load_model
from tillscope.sources.progress import ResumableRun
from tillscope.sources.storage import list_matching_names, write_json, write_table

_log = logging.getLogger(__name__)

PROXY_NOTE = "the input has no prices or totals, so each line counts as 1.0"


@dataclass(frozen=True)
class SegmentationResult:
    """Persisted outputs of ``run_segmentation``. ``report`` holds the counts of kept and dropped lines."""

    customers: DataFrame
    profiles: DataFrame
    k_sweep: DataFrame
    report: dict


def run_segmentation(
    spark: SparkSession,
    source: Source,
    output: str,
    k: int = 4,
    max_k: int = 6,
    seed: int = 42,
    date_format: str | None = None,
) -> SegmentationResult:
    """Cluster customers by their standardized recency, frequency and monetary value.

    Writes ``clean_lines``, ``rfm``, ``rfm_standardized``, ``customers``, ``profiles``, ``k_sweep`` and
    ``report.json`` under ``output``. An interrupted run resumes after the last completed stage.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    raw_df = read_sales(spark, source, date_format=date_format)
    sales_df = clean_segmentation_lines(raw_df)
    fingerprint = source_fingerprint(source, sales_df)
    run = ResumableRun(
        spark,
        output,
        source=fingerprint,
        date_format=date_format,
        k=k,
        max_k=max_k,
        seed=seed,
    )
    lines_df = run.table(
        "clean_lines", lambda: require_rows(sales_df, NO_VALID_LINES_MESSAGE)
    )
    rfm_df = run.table(
        "rfm", lambda: drop_net_refund_customers(rfm_of_stored(lines_df))
    )
    standardized_df = run.table("rfm_standardized", lambda: standardize_rfm(rfm_df))

    candidate_ks = candidate_k_range(standardized_df, max_k)
    kmeans = KMeans(Z_SCORE_COLUMNS, "customer_id", sorted({k, *candidate_ks}), [seed])
    model_dicts = run.step(
        "models", lambda: [asdict(model) for model in kmeans.fit(standardized_df)]
    )
    models_by_k = {fields["k"]: KMeansModel(**fields) for fields in model_dicts}
    clustered_df = assign_nearest_centre(
        standardized_df, Z_SCORE_COLUMNS, models_by_k[k].centres
    )
    *tables, report = run_concurrently(
        spark,
        lambda: run.table(
            "customers", lambda: clustered_df.select(*RFM_COLUMNS, "cluster")
        ),
        lambda: run.table("profiles", lambda: profiles(clustered_df, "cluster")),
        lambda: run.table(
            "k_sweep",
            lambda: compute_k_selection_metrics(
                standardized_df,
                [models_by_k[candidate_k] for candidate_k in candidate_ks],
            ),
        ),
        lambda: run.step("report", lambda: _cleaning_report(raw_df)),
    )
    write_json(spark, f"{output}/report.json", report)
    run.finish()
    return SegmentationResult(*tables, report)


def _cleaning_report(lines: DataFrame) -> dict:
    counts_by_rule = dict(
        lines.groupBy(first_failed_rule(get_segmentation_rules(lines)))
        .count()
        .collect()
    )
    report = {"kept": counts_by_rule.pop(None, 0), "dropped": counts_by_rule}
    _log.info("kept %(kept)d lines and dropped %(dropped)s", report)
    if lacks_amount_columns(lines):
        report["note"] = PROXY_NOTE
        _log.warning(PROXY_NOTE)
    return report


def score_customers(lines: DataFrame, model_path: str, output: str) -> DataFrame:
    """Score customers with the ``SegmentModel`` saved at ``model_path`` and write ``customer_segments``."""
    model = load_model(lines.sparkSession, SegmentModel, model_path)
    scored_df = model.assign(rfm(clean_segmentation_lines(lines))).select(
        *RFM_COLUMNS, "segment", "squared_distance", "margin"
    )
    return write_table(scored_df, output, "customer_segments")


def run_fixed_start(
    spark: SparkSession,
    source: Source,
    output: str,
    start: Centres,
    iterations: int = 10,
) -> DataFrame:
    """Run exactly ``iterations`` reproducible k-means steps from the centres ``start``, in standardized RFM units.

    Each iteration is checkpointed so an interrupted run can resume, and the full history is written to the
    ``iterations`` table. Returns each customer's final ``cluster`` and ``squared_distance``.
    """
    sales_df = clean_segmentation_lines(read_sales(spark, source))
    run = ResumableRun(
        spark,
        output,
        source=source_fingerprint(source, sales_df),
        start=start,
        iterations=iterations,
    )
    standardized_df = run.table(
        "points",
        lambda: standardize_rfm(rfm(sales_df)).select("customer_id", *Z_SCORE_COLUMNS),
    )
    centres, history = start, []
    for iteration in range(1, iterations + 1):
        step = KMeansIteration(
            **run.step(
                f"iteration_{iteration}",
                partial(
                    _run_kmeans_iterations, standardized_df, Z_SCORE_COLUMNS, centres, 1
                ),
            )
        )
        centres = step.centres
        history.append((iteration, centres, step.inertia))
    schema = "iteration int, centres array<array<double>>, inertia double"
    run.table("iterations", lambda: create_local_dataframe(spark, history, schema))
    run.finish()
    return assign_nearest_centre(standardized_df, Z_SCORE_COLUMNS, centres).select(
        "customer_id", "cluster", "squared_distance"
    )


def run_quarterly_refit(
    spark: SparkSession,
    source: Source,
    output: str,
    model: SegmentModel,
    iterations: int = 3,
) -> DataFrame:
    """Refit on each quarterly RFM snapshot, warm-starting from the previous centres to keep segment ids stable.

    Each quarter is checkpointed so an interrupted run can resume. Writes and returns
    ``quarterly_centres``, with each segment's ``customers`` count and centre.
    """
    sales_df = clean_segmentation_lines(read_sales(spark, source))
    run = ResumableRun(
        spark,
        output,
        source=source_fingerprint(source, sales_df),
        model=asdict(model),
        iterations=iterations,
    )
    snapshots_df = run.table(
        "snapshots", lambda: rfm_snapshots(sales_df, "quarter"), ["quarter"]
    )
    scaled_df, centres, rows = model.locate(snapshots_df), model.centres, []
    for partition_dir in list_matching_names(spark, f"{output}/snapshots/quarter=*"):
        quarter = date.fromisoformat(partition_dir.removeprefix("quarter="))
        quarter_df = scaled_df.where(F.col("quarter") == day(quarter))
        step = KMeansIteration(
            **run.step(
                f"quarter_{quarter}",
                partial(
                    _run_kmeans_iterations,
                    quarter_df,
                    SCALED_COLUMNS,
                    centres,
                    iterations,
                ),
            )
        )
        centres = step.centres
        rows += [
            (quarter, segment, step.members[segment], *centre)
            for segment, centre in enumerate(centres)
        ]
    schema = f"quarter date, segment int, customers bigint, {CENTRE_SCHEMA}"
    centres_df = run.table(
        "quarterly_centres", lambda: create_local_dataframe(spark, rows, schema)
    )
    run.finish()
    return centres_df


def _run_kmeans_iterations(
    points: DataFrame, features: Sequence[str], centres: Centres, times: int
) -> dict:
    step = move_centres(points, features, centres)
    for _ in range(times - 1):
        step = move_centres(points, features, step.centres)
    return asdict(step)
