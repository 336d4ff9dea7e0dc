"""Parquet tables with atomic multi-table commits, one per numbered batch.

Plain Parquet supports neither upserts nor transactions, so each batch writes to new folders and then
writes a small commit record listing the folders of each table. A batch that fails before the commit
has no visible effect, readers never see a partial batch, and data files are immutable.
"""

import operator
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.errors import EmptyInputError
from tillscope.session import create_local_dataframe
from tillscope.sources.storage import (
    commit_json,
    last_matching_name,
    list_matching_names,
    read_json,
)

# Compaction threshold: this many folders of a keyed or sorted table are merged into one in the next tier.
# Folder count and write amplification therefore grow only logarithmically with the number of batches.
FOLDERS_PER_TIER = 8
# Maximum key ranges pushed down to a scan, and rows per Parquet page (the smallest unit a scan can skip).
_MAX_RANGES = 32
_PAGE_ROWS = 2048
_STEM_LENGTHS = 14
# Keys that differ only in this many trailing characters always share a range: numeric ones fill about one page.
_TAIL_CHARACTERS = 3


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. ``merge`` maps each non-key column to its aggregate function.

    Each batch writes only the keys it changes, and those deltas are merged at read time.
    """

    name: str
    keys: Sequence[str]
    merge: Mapping[str, Callable[[str], Column]]

    def fold(self, rows: DataFrame) -> DataFrame:
        """Aggregate ``rows`` to one row per key."""
        return rows.groupBy(*self.keys).agg(
            *(merge_fn(name).alias(name) for name, merge_fn in self.merge.items())
        )


def newest(name: str) -> Column:
    """Return a last-write-wins aggregate that takes the value from the highest ``batch``."""
    return F.max_by(name, "batch")


@dataclass(frozen=True)
class SortedTable:
    """An append-only lookup table that every batch queries, sorted by ``key`` so ``read_near`` can skip data."""

    name: str
    key: str


# Tables that are only appended to or overwritten are identified by name alone.
Table = str | KeyedTable | SortedTable


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write. ``added`` is the new folder; ``folders`` lists the table's folders after the commit."""

    table: Table
    schema: str
    added: str
    folders: list[str]


class BatchStore:
    """A snapshot of the tables under ``folder`` as of the last committed batch. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        latest = last_matching_name(spark, f"{folder}/commits/*.json")
        self._head = (
            read_json(spark, f"{folder}/commits/{latest}")
            if latest
            else {"batch": -1, "tables": {}, "facts": {}}
        )

    @property
    def last_batch(self) -> int:
        """The ID of the last committed batch, or -1 if there is none."""
        return self._head["batch"]

    @property
    def facts(self) -> Mapping[str, Any]:
        """The commit metadata: the latest value of each extra keyword argument passed to ``commit``."""
        return self._head["facts"]

    def history(self) -> dict[int, Mapping[str, Any]]:
        """Return the commit metadata as of each committed batch, keyed by batch ID."""
        commit_files = list_matching_names(self.spark, f"{self.folder}/commits/*.json")
        commits = (
            read_json(self.spark, f"{self.folder}/commits/{name}")
            for name in commit_files
        )
        return {commit["batch"]: commit["facts"] for commit in commits}

    def has(self, table: Table) -> bool:
        """Return whether any committed batch has written the table."""
        return _table_name(table) in self._head["tables"]

    def read(self, table: Table) -> DataFrame:
        """Read the table's committed rows."""
        if not self.has(table):
            raise EmptyInputError(
                f"no batch has written {_table_name(table)} under {self.folder} yet"
            )
        return self._scan(table, **self._head["tables"][_table_name(table)])

    def read_near(self, table: SortedTable, rows: DataFrame) -> DataFrame:
        """Read committed rows matching the keys of ``rows`` using range pushdown. May also return nearby keys."""
        predicates = (
            F.col(table.key).between(low, high)
            for low, high in _key_ranges(rows, table.key)
        )
        return self.read(table).where(reduce(operator.or_, predicates, F.lit(False)))

    def unseen(self, table: SortedTable, rows: DataFrame) -> DataFrame:
        """Return the distinct ``rows`` that are not already in the table."""
        if not self.has(table):
            return rows.distinct()
        return rows.distinct().join(
            self.read_near(table, rows), rows.columns, "left_anti"
        )

    def preview(self, staged: StagedWrite) -> DataFrame:
        """Read the full table as it will be once ``staged`` is committed."""
        return self._scan(staged.table, staged.schema, staged.folders)

    def rows_of(self, staged: StagedWrite) -> DataFrame:
        """Read only the rows added by ``staged``."""
        return self._scan(staged.table, staged.schema, [staged.added])

    def stage(
        self, table: Table, rows: DataFrame, replaces: bool = False
    ) -> StagedWrite:
        """Write rows for the next commit. For a keyed table, rows are upserted and must be unique by key."""
        schema, new_folder, tier = (
            rows.schema.toNullable().toDDL(),
            self._write(table, rows, tier=0),
            0,
        )
        existing = (
            self._head["tables"][_table_name(table)]["folders"]
            if self.has(table) and not replaces
            else []
        )
        folders = [*existing, new_folder]
        while not isinstance(table, str):
            tier_folders = [
                folder
                for folder in folders
                if folder.startswith(_tier_prefix(table, tier))
            ]
            if len(tier_folders) < FOLDERS_PER_TIER:
                break
            tier += 1
            compacted_folder = self._write(
                table, self._scan(table, schema, tier_folders), tier
            )
            folders = [
                *(folder for folder in folders if folder not in tier_folders),
                compacted_folder,
            ]
        return StagedWrite(table, schema, new_folder, folders)

    def stage_rows(
        self,
        table: Table,
        rows: Iterable[Sequence],
        schema: str,
        replaces: bool = False,
    ) -> StagedWrite:
        """Stage a small collection of driver-side rows."""
        return self.stage(
            table,
            create_local_dataframe(self.spark, rows, schema).coalesce(1),
            replaces,
        )

    def commit(self, batch: int, *staged: StagedWrite, **facts: Any) -> None:
        """Atomically commit the staged writes and the ``facts`` metadata under the ID ``batch``."""
        if batch <= self.last_batch:
            raise ValueError(f"batch {batch} is already committed")
        updates = {
            _table_name(write.table): {"schema": write.schema, "folders": write.folders}
            for write in staged
        }
        head = {
            "batch": batch,
            "tables": self._head["tables"] | updates,
            "facts": {**self.facts, **facts},
        }
        commit_json(self.spark, f"{self.folder}/commits/{batch:012d}.json", head)
        self._head = head

    def _write(self, table: Table, rows: DataFrame, tier: int) -> str:
        folder = _tier_prefix(table, tier) + uuid.uuid4().hex
        writer = rows.write
        if isinstance(table, SortedTable):
            # A single batch is not worth a shuffle. Compaction sorts globally so each file has a disjoint key range.
            sorted_df = (
                rows.orderBy(table.key)
                if tier
                else rows.sortWithinPartitions(table.key)
            )
            writer = sorted_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS)
        writer.parquet(f"{self.folder}/{folder}")
        return folder

    def _scan(self, table: Table, schema: str, folders: Sequence[str]) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{folder}" for folder in folders)
        )
        return (
            table.fold(df).select(*df.columns)
            if isinstance(table, KeyedTable) and len(folders) > 1
            else df
        )


def _table_name(table: Table) -> str:
    return table if isinstance(table, str) else table.name


def _tier_prefix(table: Table, tier: int) -> str:
    return f"{_table_name(table)}/tier{tier}-"


def _key_ranges(rows: DataFrame, key: str) -> list[tuple]:
    """Return a few ranges covering the keys of ``rows``, so that one outlier key does not force a wide scan.

    Keys are grouped by length and prefix, using the longest prefix that yields at most ``_MAX_RANGES`` ranges.
    Adjacent keys are pre-aggregated, so the prefix lengths are evaluated on far fewer rows.
    """
    key_str = F.col(key).cast("string")
    group_cols = F.length(key_str).alias("length"), F.left(
        key_str, F.length(key_str) - _TAIL_CHARACTERS
    ).alias("stem")
    bounds = (
        rows.select(key)
        .dropna()
        .groupBy(*group_cols)
        .agg(F.min(key).alias("low"), F.max(key).alias("high"))
    )
    key_length = F.when(F.col("kept") > 0, F.col("length"))
    prefix = F.left("stem", F.col("kept") - 1)
    candidates = bounds.withColumn(
        "kept", F.expr(f"explode(sequence(0, {_STEM_LENGTHS - 1}))")
    )
    grouped = candidates.groupBy(
        "kept", key_length.alias("length"), prefix.alias("stem")
    )
    ranges_df = (
        grouped.agg(F.min("low"), F.max("high")).drop("length", "stem").orderBy("kept")
    )
    ranges_by_level = {}
    for prefix_level, low, high in ranges_df.take(_STEM_LENGTHS * _MAX_RANGES + 1):
        ranges_by_level.setdefault(prefix_level, []).append((low, high))
    # Longer prefixes never yield fewer ranges, so takewhile stops before accepting a level truncated by take().
    return [
        [],
        *takewhile(lambda ranges: len(ranges) <= _MAX_RANGES, ranges_by_level.values()),
    ][-1]
