"""Silhouette scores: how much closer a point is to its own cluster than to the nearest other cluster.

A point scores (b - a) / max(a, b), where a is its mean distance to the other points in its cluster and b
its smallest mean distance to another cluster. The score is 0 for a singleton cluster or if a = b = 0, and
null if there is only one cluster.

``squared_silhouette`` and ``estimate_silhouette`` only aggregate the points, so they scale to any input size.
``exact_silhouette`` needs all pairwise distances, so it takes quadratic time.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillscope.functions.names import quoted
from tillscope.functions.numeric import double_sql, mean_of
from tillscope.operators.centres import assign_nearest_centre
from tillscope.operators.joins import lookup_join
from tillscope.operators.kernels import distance_sums
from tillscope.session import checkpoint_with_metrics, shuffle_partitions, stage

# Grid resolutions, tried in order: the minimum ratio of a cell's distance from the centroid to its width.
_RESOLUTIONS = (3, 6, 12, 48, 384)
# Limits on cells per block. Within them, blocks are sized to give each task a few tiles (block pairs).
_MIN_BLOCK_SIZE = 512
_MAX_BLOCK_SIZE = 8192


def _silhouette_score(intra: str, inter: str) -> Column:
    """Compute the silhouette from the mean intra-cluster (null for a singleton) and nearest-cluster distances."""
    return F.expr(
        f"IF({inter} IS NULL, NULL, coalesce(try_divide({inter} - {intra}, greatest({intra}, {inter})), 0))"
    )


def _summary(features: Sequence[str]) -> list[Column]:
    """Return the ``members``, ``mean`` and ``variance`` (summed over features) aggregates for a group of points."""
    return [
        F.count("*").alias("members"),
        F.array(*map(mean_of, features)).alias("mean"),
        sum(map(F.var_pop, features)).alias("variance"),
    ]


def squared_silhouette(
    df: DataFrame, features: Sequence[str], cluster_col: str
) -> DataFrame:
    """Add each point's exact squared-distance ``silhouette`` and its nearest other cluster, ``neighbour``.

    ``cluster_col`` must hold a small number of integer cluster IDs. The mean squared distance to a cluster is the
    squared distance to its centroid plus its variance, so only one summary row per cluster is needed.
    """
    summaries = (
        df.groupBy(F.col(cluster_col).alias("id")).agg(*_summary(features)).collect()
    )
    intra = ["double(NULL)"]
    inter = ["CAST(NULL AS struct<distance: double, id: int>)"]
    for index, summary in enumerate(summaries):
        is_intra = f"{quoted(cluster_col)} = {summary.id}"
        distance = f"(distances[{index}] + {double_sql(summary.variance)})"
        intra.append(
            f"IF({is_intra}, try_divide({distance} * {summary.members}, {summary.members - 1}), NULL)"
        )
        inter.append(
            f"IF({is_intra}, NULL, struct({distance} AS distance, {summary.id} AS id))"
        )
    return (
        assign_nearest_centre(
            df, features, [summary.mean for summary in summaries], "_nearest"
        )
        .selectExpr(
            "*",
            f"coalesce({', '.join(intra)}) AS _own",
            f"array_min(array({', '.join(inter)})) AS _next",
        )
        .withColumns(
            {
                "silhouette": _silhouette_score("_own", "_next.distance"),
                "neighbour": F.col("_next.id"),
            }
        )
        .drop("_nearest", "_own", "_next", "distances", "squared_distance")
    )


def estimate_silhouette(
    df: DataFrame,
    features: Sequence[str],
    cluster_col: str,
    by: Sequence[str] = (),
    tolerance: float = 0.02,
) -> DataFrame:
    """Return each cluster's ``members`` and mean Euclidean ``silhouette``, estimated to within ``tolerance``.

    ``df`` should be materialized and have few features; ``by`` distinguishes multiple clusterings. Points are
    aggregated into grid cells, which are compared pairwise to bound the mean distances. The grid is
    refined until the error bound is at most half the tolerance. The other half is reserved for
    the much smaller error of scoring a cell's points together.
    """
    keys = [*by, cluster_col]
    df = df.select(*keys, *features)
    with_centroid_df = lookup_join(
        df, df.groupBy(*keys).agg(F.array(*map(F.avg, features)).alias("middle")), keys
    )
    for resolution in _RESOLUTIONS:
        cells_df, metrics = checkpoint_with_metrics(
            _build_grid_cells(with_centroid_df, features, keys, resolution),
            cells=F.count("*"),
        )
        grouped_bounds = _silhouette_bounds(
            cells_df, metrics["cells"], cluster_col, by
        ).groupBy(*keys)
        clusters_df, metrics = checkpoint_with_metrics(
            grouped_bounds.agg(
                F.expr("sum(members) AS members"),
                F.expr("sum(members * (low + high) / 2) / sum(members) AS silhouette"),
                F.expr("sum(members * (high - low) / 2) / sum(members) AS doubt"),
            ),
            doubt=F.max("doubt"),
        )
        if (metrics["doubt"] or 0) <= tolerance / 2:
            return clusters_df.drop("doubt")
    raise ValueError(
        f"the silhouette cannot be bracketed to {tolerance}; are all features finite?"
    )


def overall_silhouette(clusters_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``estimate_silhouette`` output into total ``members`` and mean ``silhouette`` per clustering."""
    return clusters_df.groupBy(*by).agg(
        F.expr("coalesce(sum(members), 0) AS members"),
        F.expr("sum(silhouette * members) / sum(members) AS silhouette"),
    )


def exact_silhouette(
    df: DataFrame, key_col: str, vector_col: str, cluster_col: str
) -> DataFrame:
    """Return each point's unique key, cluster and exact Euclidean ``silhouette``, for vectors of any dimension.

    Duplicate vectors within a cluster are scored once. Runtime is quadratic in the number of distinct vectors.
    """
    deduped_df = df.groupBy(cluster_col, vector_col).agg(
        F.min(key_col).alias("cell"), F.count("*").alias("members")
    )
    cells_df = stage(
        deduped_df.withColumnRenamed(vector_col, "mean").withColumn(
            "variance", F.lit(0.0)
        ),
        "distinct_vectors",
    )
    scores_df = _silhouette_bounds(cells_df, cells_df.count(), cluster_col, []).select(
        "cell", F.col("high").alias("silhouette")
    )
    duplicates_df = cells_df.where("members > 1").select(
        cluster_col, F.col("mean").alias(vector_col), "cell"
    )
    assigned_df = df.join(duplicates_df, [cluster_col, vector_col], "left").withColumn(
        "cell", F.coalesce("cell", key_col)
    )
    return assigned_df.join(scores_df, "cell").select(
        key_col, cluster_col, "silhouette"
    )


def _build_grid_cells(
    df: DataFrame, features: Sequence[str], keys: Sequence[str], resolution: int
) -> DataFrame:
    """Aggregate points into grid cells whose width doubles with the distance from the centroid (``middle``).

    At any scale, this keeps each cell small relative to its points' distances to the other points, and the
    cell count grows only logarithmically with the number of points.
    """
    offsets = [
        f"({quoted(name)} - middle[{axis}])" for axis, name in enumerate(features)
    ]
    max_offset = f"greatest(0D, {', '.join(f'abs{offset}' for offset in offsets)})"
    grid_coords = [
        F.expr(f"floor({offset} / width) AS place_{axis}")
        for axis, offset in enumerate(offsets)
    ]
    return (
        df.withColumn(
            "width", F.expr(f"pow(2, floor(log2({max_offset}))) / {resolution}")
        )
        .groupBy(*keys, "width", *grid_coords)
        .agg(*_summary(features))
        .select(
            *keys,
            F.monotonically_increasing_id().alias("cell"),
            "mean",
            "members",
            "variance",
        )
    )


def _silhouette_bounds(
    cells_df: DataFrame, num_cells: int, cluster_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute ``low`` and ``high`` bounds on each cell's silhouette. They are equal when cells are single points."""
    cell_cols = [*by, cluster_col, "cell", "members", "variance"]
    is_intra = f"other = {quoted(cluster_col)}"
    distances_df = (
        _blockwise_distance_sums(cells_df, num_cells, cluster_col, by)
        .groupBy(*cell_cols, "other")
        .agg(
            *(
                F.expr(
                    f"try_divide(sum({bound}), sum(others) - int({is_intra})) AS {bound}"
                )
                for bound in ("least", "most")
            )
        )
        .groupBy(*cell_cols)
        .agg(
            F.expr(f"min(least) FILTER (WHERE {is_intra}) AS own_least"),
            F.expr(f"min(most) FILTER (WHERE {is_intra}) AS own_most"),
            F.expr(
                f"sort_array(collect_list(least) FILTER (WHERE NOT {is_intra})) AS rivals"
            ),
            F.expr(f"min(most) FILTER (WHERE NOT {is_intra}) AS next_most"),
        )
    )
    # If a cell lies between two other clusters, each point uses the nearer one, lowering b by up to the cell's radius.
    inter_lower = (
        "least(get(rivals, 0), (get(rivals, 0) + get(rivals, 1)) / 2 - sqrt(variance))"
    )
    low = _silhouette_score("own_most", inter_lower)
    high = _silhouette_score("own_least", "next_most")
    return distances_df.select(*cell_cols, low.alias("low"), high.alias("high"))


def _blockwise_distance_sums(
    cells_df: DataFrame, num_cells: int, cluster_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute partial ``distance_sums`` from each cell to each cluster (``other``), with point counts in ``others``.

    Cells are packed into blocks of one row each and processed one block pair at a time. Cell pairs are never
    materialized as rows, and no task holds more than two blocks, regardless of cluster size.
    """
    num_partitions = shuffle_partitions(cells_df.sparkSession)
    num_blocks = max(
        1,
        min(num_cells // _MIN_BLOCK_SIZE, 3 * math.isqrt(num_partitions)),
        math.ceil(num_cells / _MAX_BLOCK_SIZE),
    )
    cell_cols = [F.col(cluster_col).alias("cluster"), "cell", "members", "variance"]
    sum_cols = F.col(cluster_col).alias("other"), *map(
        F.expr, ("0D AS least", "0D AS most", "0L AS others")
    )
    schema = cells_df.select(*by, *cell_cols, *sum_cols).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def sum_tile_distances(tile: pa.Table) -> pa.Table:
        blocks = [
            pa.Table.from_struct_array(block.values).sort_by("cluster")
            for block in tile["cells"]
        ]
        if len(blocks) == 1 and tile["first"][0] != tile["second"][0]:
            return arrow_schema.empty_table()
        sums = pa.concat_tables(
            distance_sums(blocks[0], blocks[-1])[: len(blocks)]
        ).combine_chunks()
        return pa.table(
            [*(pa.repeat(tile[name][0], len(sums)) for name in by), *sums.columns],
            schema=arrow_schema,
        )

    # Assign tiles to partitions round-robin: there are too few for hash partitioning to spread them evenly.
    tile_index = F.expr("second * (second + 1L) DIV 2 + first") + F.hash(F.lit(0), *by)
    return (
        cells_df.groupBy(*by, F.expr(f"pmod(hash(cell), {num_blocks}) AS block"))
        .agg(F.collect_list(F.struct(*cell_cols, "mean")).alias("cells"))
        .selectExpr("*", f"explode(sequence(0, {num_blocks - 1})) AS partner")
        .selectExpr(
            "* EXCEPT (partner)",
            "least(block, partner) AS first",
            "greatest(block, partner) AS second",
        )
        .withColumn("task", F.pmod(tile_index, F.lit(num_partitions)).cast("int"))
        .repartitionById(num_partitions, "task")
        .groupBy("task", *by, "first", "second")
        .applyInArrow(sum_tile_distances, schema)
        .withColumnRenamed("cluster", cluster_col)
    )
