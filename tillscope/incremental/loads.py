"""Incremental loading of new files into a stored result, one batch per calendar month."""

import uuid
from collections.abc import Callable
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.errors import InvalidInputError
from tillscope.sources.state import BatchStore, SortedTable, StagedWrite
from tillscope.sources.storage import list_matching_names, write_table
from tillscope.sources.tables import read_files, list_table_files

_LINES = "invoice_lines"
# Cap rows per file: a month in one file is mostly one Parquet row group, read by a single task even if cores are idle.
_BACKLOG_FILE_ROWS = 200_000


class MergeFunction(Protocol):
    """Merges one batch of lines into the store and commits it with ``facts``. No-op if it is already committed."""

    def __call__(
        self, store: BatchStore, lines: DataFrame, batch: int, **facts: Any
    ) -> None: ...


def stage_new_files(
    store: BatchStore, data_dir: str, table: str
) -> tuple[list[str], StagedWrite]:
    """Return the new files of a standard table and a staged write that marks them as ingested when committed.

    Only file names and sizes are compared, so rows may arrive out of order. Files must be written atomically and be
    immutable: an ingested file whose size has changed is rejected, since its new rows cannot be identified.
    """
    manifest = SortedTable(f"taken_{table}", "file")
    files = list_table_files(store.spark, data_dir, table)
    if store.has(manifest):
        ingested_files = store.read(manifest).selectExpr("file", "bytes AS known_bytes")
        files = files.join(ingested_files, "file", "left").where(
            "NOT bytes <=> known_bytes"
        )
    file_rows = files.collect()
    if modified_files := [
        row.file for row in file_rows if row.asDict().get("known_bytes") is not None
    ]:
        raise InvalidInputError(
            f"{modified_files[0]} has changed since it was taken in; add new rows as new files"
        )
    file_names = sorted(row.file for row in file_rows)
    return file_names, store.stage_rows(
        manifest, (row[:2] for row in file_rows), "file string, bytes bigint"
    )


def merge_monthly_loads(
    store: BatchStore,
    data_dir: str,
    prepare: Callable[[DataFrame], DataFrame],
    merge: MergeFunction,
) -> None:
    """Apply ``merge`` to new invoice line files, one batch per ``loaded_at`` month, oldest first.

    New files are read once, transformed by ``prepare`` and written to a backlog partitioned by month. One commit marks
    them as ingested, and each later commit records the ``month`` it merged. The call is therefore idempotent, and an
    interrupted run resumes at the first uncommitted month without rereading the input.
    """
    _process_backlog(store, merge)
    new_files, staged_manifest = stage_new_files(store, data_dir, _LINES)
    is_first_run = store.last_batch < 0
    if not new_files and not is_first_run:
        return
    month = F.zeroifnull(100 * F.year("loaded_at") + F.month("loaded_at"))
    lines = (
        prepare(read_files(store.spark, data_dir, _LINES, new_files))
        .withColumn("month", month)
        .drop("loaded_at")
    )
    folder = f"backlog/{uuid.uuid4().hex}"
    write_table(
        lines, store.folder, folder, ["month"], maxRecordsPerFile=_BACKLOG_FILE_ROWS
    )
    months = sorted(
        int(name.split("=")[1])
        for name in list_matching_names(store.spark, f"{store.folder}/{folder}/month=*")
    )
    backlog = {
        "folder": folder,
        "schema": lines.drop("month").schema.toNullable().toDDL(),
    }
    store.commit(
        store.last_batch + 1,
        staged_manifest,
        backlog=backlog,
        month=None,
        months_due=months,
    )
    if is_first_run and not months:
        merge(store, lines.drop("month").limit(0), store.last_batch + 1)
    _process_backlog(store, merge)


def _process_backlog(store: BatchStore, merge: MergeFunction) -> None:
    while store.facts.get("months_due"):
        backlog, (month, *remaining_months) = (
            store.facts["backlog"],
            store.facts["months_due"],
        )
        lines = store.spark.read.schema(backlog["schema"]).parquet(
            f"{store.folder}/{backlog['folder']}/month={month}"
        )
        merge(
            store, lines, store.last_batch + 1, month=month, months_due=remaining_months
        )
