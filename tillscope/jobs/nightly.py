"""Nightly refresh job: ingest new files, update the stored aggregates, refit the model and publish atomically.

Each step has its own store under ``output`` and commits once per night, under that night's batch
id. An interrupted run therefore resumes at the first uncommitted step, using the same files that
the intake step recorded. Consumers read only ``releases``, where a single commit swaps every table.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.incremental.customers import merge_customers, stored_rfm
from tillscope.incremental.exports import QUARANTINE, stage_exports
from tillscope.incremental.loads import stage_new_files
from tillscope.incremental.rules import RULES, merge_rules
from tillscope.operators.centres import assign_nearest_centre
from tillscope.operators.cleaning import SALES_COLUMNS, filter_basket_lines, line_total
from tillscope.operators.exports import is_valid_sale, filter_loadable_lines, quarantine
from tillscope.operators.kmeans import KMeans
from tillscope.operators.rfm import MEASURES, RFM_COLUMNS
from tillscope.operators.rules import DEFAULT_THRESHOLDS, RuleThresholds
from tillscope.operators.scaling import fit_scales, standardize
from tillscope.operators.segments import Z_SCORE_COLUMNS, profiles
from tillscope.session import run_concurrently
from tillscope.sources.state import BatchStore, StagedWrite
from tillscope.sources.tables import read_files

CUSTOMERS = "customers"
SEGMENTS = "segments"
_EXPORTED_LINES = "exported_lines"
_LOAD_FILES = "load_files"


def open_releases(spark: SparkSession, output: str) -> BatchStore:
    """Open the latest release: one run's ``CUSTOMERS``, ``SEGMENTS`` and ``RULES``, with its ``model`` in ``facts``."""
    return BatchStore(spark, f"{output}/releases")


def run_nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str,
    k: int = 4,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
) -> BatchStore:
    """Publish the next release, reading only the new files in ``invoice_lines`` and ``invoice_files``."""
    release_store = open_releases(spark, output)
    batch = release_store.last_batch + 1
    intake_store, customer_store, basket_store = (
        BatchStore(spark, f"{output}/{step}")
        for step in ("intake", "customers", "baskets")
    )
    if intake_store.last_batch < batch:
        _ingest_new_files(intake_store, data_dir, batch)
    new_lines = _read_nightly_lines(intake_store, data_dir)

    def refresh_segments() -> tuple[list[StagedWrite], dict]:
        merge_customers(customer_store, new_lines.where(is_valid_sale()), batch)
        return _stage_segments(release_store, stored_rfm(customer_store), k)

    def refresh_rules() -> StagedWrite:
        merge_rules(
            basket_store,
            filter_basket_lines(new_lines.where("priced")),
            batch,
            thresholds,
        )
        return release_store.stage(RULES, basket_store.read(RULES), replaces=True)

    (staged_segments, model), staged_rules = run_concurrently(
        spark, refresh_segments, refresh_rules
    )
    release_store.commit(
        batch, *staged_segments, staged_rules, model=model, **basket_store.facts
    )
    return release_store


def _ingest_new_files(intake_store: BatchStore, data_dir: str, batch: int) -> None:
    """Commit the batch's inputs: the lines of new exports and the names of new load files, which are not copied."""
    (load_files, staged_load_manifest), (export_files, staged_export_manifest) = (
        run_concurrently(
            intake_store.spark,
            lambda: stage_new_files(intake_store, data_dir, "invoice_lines"),
            lambda: stage_new_files(intake_store, data_dir, "invoice_files"),
        )
    )
    parsed, staged_fingerprints = stage_exports(
        intake_store,
        read_files(intake_store.spark, data_dir, "invoice_files", export_files),
    )
    staged_writes = run_concurrently(
        intake_store.spark,
        lambda: intake_store.stage(
            _EXPORTED_LINES, filter_loadable_lines(parsed), replaces=True
        ),
        lambda: intake_store.stage(QUARANTINE, quarantine(parsed)),
        lambda: intake_store.stage_rows(
            _LOAD_FILES, zip(load_files), "file string", replaces=True
        ),
    )
    intake_store.commit(
        batch,
        staged_load_manifest,
        staged_export_manifest,
        staged_fingerprints,
        *staged_writes,
    )


def _read_nightly_lines(intake_store: BatchStore, data_dir: str) -> DataFrame:
    """Union the batch's load and export lines, casting invoice numbers to string so both share one key space."""
    export_columns = {
        "invoice_no": F.col("invoice_no").cast("string"),
        "total_price": line_total(),
        "priced": F.lit(True),
    }
    load_files = [row.file for row in intake_store.read(_LOAD_FILES).collect()]
    loaded_lines = read_files(intake_store.spark, data_dir, "invoice_lines", load_files)
    typed = loaded_lines.select(*SALES_COLUMNS).withColumns(export_columns)
    return typed.union(intake_store.read(_EXPORTED_LINES).select(*typed.columns))


def _stage_segments(
    release_store: BatchStore, rfm: DataFrame, k: int
) -> tuple[list[StagedWrite], dict]:
    """Refit the segmentation model. Returns the staged writes and the model metadata (scaler stats and centroids)."""
    scales = fit_scales(rfm, MEASURES)
    features = standardize(rfm, scales)
    (model,) = KMeans(Z_SCORE_COLUMNS, "customer_id", [k]).fit(features)
    assignments = assign_nearest_centre(features, Z_SCORE_COLUMNS, model.centres)
    staged_writes = run_concurrently(
        release_store.spark,
        lambda: release_store.stage(
            CUSTOMERS, assignments.select(*RFM_COLUMNS, "cluster"), replaces=True
        ),
        lambda: release_store.stage(
            SEGMENTS, profiles(assignments, "cluster"), replaces=True
        ),
    )
    return staged_writes, asdict(model) | {
        "scales": {name: asdict(stats) for name, stats in scales.items()}
    }
