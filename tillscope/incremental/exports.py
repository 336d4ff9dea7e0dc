"""Idempotent ingestion of branch exports."""

from pyspark.sql import DataFrame

from tillscope.operators.exports import filter_loadable_lines, parse_exports, quarantine
from tillscope.operators.joins import Lookup
from tillscope.operators.sheets import fingerprint_files
from tillscope.session import run_concurrently, stage
from tillscope.sources.state import BatchStore, SortedTable, StagedWrite

LINES = "invoice_lines"
QUARANTINE = "quarantine"
_LOADED_IDS = SortedTable("loaded_file_ids", "file_id")
_FINGERPRINTS = SortedTable("file_fingerprints", "digest")


def load_exports(store: BatchStore, files: DataFrame) -> None:
    """Parse the files whose ``file_id`` is not yet loaded and append their rows to ``LINES`` and ``QUARANTINE``."""
    if store.has(_LOADED_IDS):
        files = Lookup.of(store.unseen(_LOADED_IDS, files.select("file_id"))).attach(
            files, ["file_id"], "left_semi"
        )
    parsed = stage(parse_exports(files), "parsed_exports")
    staged_writes = run_concurrently(
        store.spark,
        lambda: store.stage(LINES, filter_loadable_lines(parsed).drop("priced")),
        lambda: store.stage(QUARANTINE, quarantine(parsed)),
        lambda: store.stage(_LOADED_IDS, files.select("file_id")),
    )
    store.commit(store.last_batch + 1, *staged_writes)


def stage_exports(store: BatchStore, files: DataFrame) -> tuple[DataFrame, StagedWrite]:
    """Run ``parse_exports`` on new files, identified by file name and content digest rather than by id.

    Returns the parsed rows and a staged write that marks the files as ingested when committed.
    """
    fingerprints = fingerprint_files(files)
    if store.has(_FINGERPRINTS):
        fingerprints = stage(fingerprints, "arrived_files")
        fingerprints = fingerprints.join(
            store.read_near(_FINGERPRINTS, fingerprints),
            ["file_name", "digest"],
            "left_anti",
        )
    new_fingerprints = Lookup.of(fingerprints)
    new_files = new_fingerprints.select("file_id").attach(
        files, ["file_id"], "left_semi"
    )
    parsed, staged_fingerprints = run_concurrently(
        store.spark,
        lambda: stage(parse_exports(new_files), "parsed_exports"),
        lambda: store.stage(_FINGERPRINTS, new_fingerprints.table),
    )
    return parsed, staged_fingerprints
