"""Skew-tolerant joins, for data in which one join key accounts for a large share of the rows.

Spark's adaptive skew join first shuffles the large side, and is skipped when an aggregation on the same key
follows. Here the small side is measured instead: if it fits it is broadcast, and if not, hot keys are salted.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tillscope.functions.names import column
from tillscope.session import checkpoint, checkpoint_with_metrics, shuffle_partitions

BROADCAST_SETTING = "spark.tillscope.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table whose measured size determines the join strategy."""

    table: DataFrame
    rows: int
    fits_broadcast: bool
    summary: Mapping[str, Any]

    @classmethod
    def of(cls, df: DataFrame, **summary: Column) -> "Lookup":
        """Checkpoint ``df``, computing its size and the ``summary`` aggregates in the same pass."""
        fixed_bytes = F.lit(8 * (len(df.columns) + 1)).cast("long")
        row_bytes = sum(
            (
                size
                for size in map(_estimate_variable_bytes, df.schema)
                if size is not None
            ),
            fixed_bytes,
        )
        checkpointed_df, metrics = checkpoint_with_metrics(
            df, _rows=F.count("*"), _bytes=F.sum(row_bytes), **summary
        )
        broadcast_threshold = int(
            df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
        )
        return cls(
            checkpointed_df,
            metrics.pop("_rows"),
            (metrics.pop("_bytes") or 0) < broadcast_threshold,
            metrics,
        )

    def select(self, *columns: Column | str) -> "Lookup":
        """Select or rename columns without recomputing the table's size."""
        return replace(self, table=self.table.select(*columns))

    def where(self, condition: Column | str) -> "Lookup":
        """Filter the table without recomputing its size, so ``rows`` becomes an upper bound."""
        return replace(self, table=self.table.where(condition))

    def attach(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
        work: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table, using a broadcast join if it fits and ``salted_join`` otherwise.

        ``work`` holds per-key costs, as in ``find_hot_keys``. If omitted, the rows of ``df`` are counted per key first.
        """
        if self.fits_broadcast:
            return df.join(F.broadcast(self.table), list(join_keys), how)
        if work is None:
            work = checkpoint(df.groupBy(*join_keys).agg(F.count("*").alias("work")))
        return salted_join(
            df, self.table, join_keys, find_hot_keys(work, join_keys), how
        )


def _estimate_variable_bytes(field: StructField) -> Column | None:
    """Estimate a value's size in bytes beyond its fixed slot in the row. Return ``None`` for fixed-width types."""
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        return F.zeroifnull(8 * F.array_size(column(field.name)) + 16)
    if isinstance(
        field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
    ):
        return F.zeroifnull(F.octet_length(column(field.name).cast("string")))
    return None


def with_summary(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Add the columns of the single-row ``summary_df`` to every row, using a scalar subquery to avoid a join."""
    with_struct_df = df.withColumn(
        "_summary", summary_df.select(F.struct("*")).scalar()
    )
    return with_struct_df.select("*", "_summary.*").drop("_summary")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``. With no join keys, ``lookup_df`` must be a single row, which is added to every row."""
    return (
        Lookup.of(lookup_df).attach(df, join_keys, how)
        if join_keys
        else with_summary(df, lookup_df)
    )


def null_safe_join_condition(join_keys: Sequence[str], prefix: str) -> Column:
    """Build a null-safe equality condition between each join key and the column ``<prefix><key>``."""
    return reduce(
        operator.and_, (F.col(key).eqNullSafe(F.col(prefix + key)) for key in join_keys)
    )


def find_hot_keys(
    work: DataFrame,
    join_keys: Sequence[str],
    measured: tuple[float, float] | None = None,
) -> DataFrame | None:
    """Return the keys that cost more than an average partition, with their salt bucket count (``lanes``), or ``None``.

    ``work`` has one row per key, with its cost in a ``work`` column. There are always fewer hot keys than partitions.
    Pass that column's sum and maximum as ``measured`` to avoid an extra scan.
    """
    num_partitions = shuffle_partitions(work.sparkSession)
    total_cost, max_cost = measured or work.agg(F.sum("work"), F.max("work")).first()
    if not total_cost or max_cost * num_partitions <= total_cost:
        return None
    num_buckets = F.ceil(F.col("work") * (num_partitions / total_cost)).cast("int")
    return checkpoint(
        work.where(num_buckets > 1).select(*join_keys, num_buckets.alias("lanes"))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    hot_keys_df: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join, splitting each key from ``find_hot_keys`` across salt buckets.

    Each left row of a hot key goes to one bucket and its right rows are replicated to all; other keys are not replicated.
    The join always uses the full number of shuffle partitions, since its output may be far larger than its input.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    if hot_keys_df is None:
        return left.repartition(num_partitions, *join_keys).join(
            right, list(join_keys), how
        )

    # A key's salt buckets map to consecutive partitions, because hashing them would cause collisions.
    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        prefixed_keys_df = hot_keys_df.toDF(
            *(f"_hot_{name}" for name in hot_keys_df.columns)
        )
        salted_df = df.join(
            F.broadcast(prefixed_keys_df),
            null_safe_join_condition(join_keys, "_hot_"),
            "left",
        ).withColumn("_lane", salt)
        base_partition = F.pmod(
            F.hash(*(F.col(key).cast(left.schema[key].dataType) for key in join_keys)),
            F.lit(num_partitions),
        )
        assigned_df = salted_df.withColumn(
            "_task", (base_partition + F.col("_lane")) % num_partitions
        ).drop("_lane", *prefixed_keys_df.columns)
        return assigned_df.repartitionById(num_partitions, "_task")

    # Hashing the partition ID spreads exact duplicates, while keeping the salts deterministic on task retry.
    num_buckets = F.coalesce("_hot_lanes", F.lit(1))
    salted_left_df = repartition_with_salt(
        left,
        F.pmod(F.hash(F.spark_partition_id(), *map(column, left.columns)), num_buckets),
    )
    replicated_right_df = repartition_with_salt(
        right, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_left_df.join(replicated_right_df, [*join_keys, "_task"], how).drop(
        "_task"
    )
