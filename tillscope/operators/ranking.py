"""Order-dependent operations that avoid moving an entire table or group into a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillscope.functions.numeric import uniform_hash
from tillscope.operators.joins import lookup_join, null_safe_join_condition
from tillscope.session import checkpoint_with_metrics


def with_running_totals(
    df: DataFrame, order: Sequence[str], weights: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<weight>_before``, the sum over the group's preceding rows, and ``<weight>_total``, the group total.

    ``order`` must be unique within each group. The data is range-partitioned, so a large group spans many partitions.
    Sums are computed within each partition and then offset by the totals from the other partitions.
    """
    partitioned_df, metrics = checkpoint_with_metrics(
        df.repartitionByRange(*by, *order).withColumn("_slice", F.spark_partition_id()),
        last_slice=F.max("_slice"),
    )
    sum_exprs = _running_total_columns(
        weights, Window.partitionBy("_slice", *by).orderBy(*order)
    )
    if not metrics["last_slice"]:
        return partitioned_df.withColumns(sum_exprs).drop("_slice")

    offsets_df = _cross_partition_totals(partitioned_df, weights, by)
    return (
        partitioned_df.repartitionById(metrics["last_slice"] + 1, "_slice")
        .withColumns(sum_exprs)
        .join(
            F.broadcast(offsets_df),
            null_safe_join_condition(["_slice", *by], "_of_"),
            "left",
        )
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"_carried_{name}") for name in sum_exprs}
        )
        .drop("_slice", *offsets_df.columns)
    )


def _running_total_columns(
    weights: Sequence[str], window: WindowSpec
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_exprs = {}
    for weight in weights:
        sum_exprs[f"{weight}_before"] = F.coalesce(
            F.sum(weight).over(preceding_window), F.lit(0)
        )
        sum_exprs[f"{weight}_total"] = F.sum(weight).over(full_window)
    return sum_exprs


def _cross_partition_totals(
    partitioned_df: DataFrame, weights: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the offsets contributed by other partitions for each group that crosses a partition boundary.

    Only a partition's first and last groups can cross a boundary, so there are at most two rows per partition.
    """
    subtotals_df = partitioned_df.groupBy("_slice", *by).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    group_window = Window.partitionBy(*by)
    totals_df = subtotals_df.withColumns(
        _running_total_columns(weights, group_window.orderBy("_slice"))
    )
    return (
        totals_df.withColumn("_pieces", F.count("*").over(group_window))
        .where("_pieces > 1")
        .select(
            *(F.col(key).alias(f"_of_{key}") for key in ("_slice", *by)),
            *(
                F.col(f"{weight}_before").alias(f"_carried_{weight}_before")
                for weight in weights
            ),
            *(
                (F.col(f"{weight}_total") - F.col(weight)).alias(
                    f"_carried_{weight}_total"
                )
                for weight in weights
            ),
        )
    )


def with_row_index(df: DataFrame, order: Sequence[str], index_col: str) -> DataFrame:
    """Add a consecutive, zero-based row index ordered by the unique key ``order``.

    After one distributed sort, rows are numbered within each partition and offset by the preceding partitions' counts.
    """
    indexed_df, metrics = checkpoint_with_metrics(
        df.orderBy(*order).withColumns(
            {
                index_col: F.monotonically_increasing_id(),
                "_slice": F.spark_partition_id(),
            }
        ),
        last_slice=F.max("_slice"),
    )
    if not metrics["last_slice"]:
        return indexed_df.drop("_slice")

    offsets = [0] * (metrics["last_slice"] + 1)
    preceding_rows = 0
    for partition_id, min_id, num_rows in sorted(
        indexed_df.groupBy("_slice").agg(F.min(index_col), F.count("*")).collect()
    ):
        offsets[partition_id] = preceding_rows - min_id
        preceding_rows += num_rows
    offset_expr = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    )
    return indexed_df.withColumn(index_col, F.col(index_col) + offset_expr).drop(
        "_slice"
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a one-based ``rank``.

    Spark also applies limits of up to 1000 on the map side, so a skewed group shuffles only ``top_n`` rows per task.
    """
    ranked_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.where(F.col("rank") <= top_n)


def preview(df: DataFrame, key: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows sorted by ``key``, since a DataFrame has no inherent row order."""
    return df.orderBy(key).limit(num_rows)


def sample_per_group(
    df: DataFrame, by: Sequence[str], key: str, sample_size: int, seed: int = 42
) -> DataFrame:
    """Sample ``sample_size`` rows per group, or all if fewer. ``weight`` is the number of rows each one represents.

    Selects the rows with the lowest hash of their unique ``key``. Rows whose hash is more than ten standard
    deviations above the expected cutoff are filtered out before the shuffle.
    """
    with_counts_df = lookup_join(
        df, df.groupBy(*by).agg(F.count("*").alias("_members")), by
    )
    key_hash = uniform_hash(F.col(key), F.lit(seed))
    candidates_df = with_counts_df.where(
        key_hash * F.col("_members") < sample_size + 10 * math.sqrt(sample_size) + 50
    )
    sampled_df = top_per_group(candidates_df, by, [key_hash, key], sample_size)
    return sampled_df.withColumn(
        "weight", F.col("_members") / F.least("_members", F.lit(sample_size))
    ).drop("rank", "_members")
