"""Nearest-centre assignment and the k-means update step."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.names import quoted
from tillscope.functions.numeric import double_sql

Centres = Sequence[Sequence[float]]
NO_CLUSTER = -1


def centres_sql(centres: Centres) -> str:
    """Return the centres as a SQL array of arrays."""
    arrays = ", ".join(
        f"array({', '.join(map(double_sql, centre))})" for centre in centres
    )
    return f"CAST(array({arrays}) AS array<array<double>>)"


def squared_distance_sql(features: Sequence[str], centre: str) -> str:
    """Return SQL for the squared distance from a row's ``features`` to the SQL array ``centre``."""
    diffs = [
        f"({quoted(name)} - {centre}[{axis}])" for axis, name in enumerate(features)
    ]
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def assign_nearest_centre_from_column(
    points: DataFrame,
    features: Sequence[str],
    centres_col: str,
    max_centres: int,
    output_col: str = "cluster",
) -> DataFrame:
    """Add the nearest centre's index as ``output_col``, and its ``squared_distance``. Ties go to the lowest index.

    Each row has up to ``max_centres`` centres in ``centres_col``; ``distances`` holds the squared distance to
    each. Rows with no centres or a null feature get ``NO_CLUSTER``. Because the index is never null, a
    downstream join on it gives Spark no null filter to push down, which would recompute every distance.
    """
    distance_exprs = {
        f"_to_{index}": squared_distance_sql(features, f"get({centres_col}, {index})")
        for index in range(max(max_centres, 1))
    }
    cases = " ".join(
        f"WHEN {distance_col} THEN {index}"
        for index, distance_col in enumerate(distance_exprs)
    )
    nearest_index = F.expr(f"CASE squared_distance {cases} ELSE {NO_CLUSTER} END")
    return (
        points.selectExpr(
            "*",
            *(
                f"{sql} AS {distance_col}"
                for distance_col, sql in distance_exprs.items()
            ),
        )
        .withColumn(
            "squared_distance", F.expr(f"least(NULL, {', '.join(distance_exprs)})")
        )
        .withColumns(
            {
                output_col: nearest_index,
                "distances": F.expr(f"array({', '.join(distance_exprs)})"),
            }
        )
        .drop(*distance_exprs)
    )


def assign_nearest_centre(
    points: DataFrame,
    features: Sequence[str],
    centres: Centres,
    output_col: str = "cluster",
) -> DataFrame:
    """Apply ``assign_nearest_centre_from_column`` with the same ``centres`` for all rows."""
    # A generator emits the centres as data instead of inlined code, so iterations reuse one compiled stage.
    with_centres_df = points.withColumn(
        "_centres", F.expr(f"explode(array({centres_sql(centres)}))")
    )
    return assign_nearest_centre_from_column(
        with_centres_df, features, "_centres", len(centres), output_col
    ).drop("_centres")


@dataclass(frozen=True)
class KMeansIteration:
    """One k-means iteration: the assignment's cluster sizes (``members``) and ``inertia``, and the updated ``centres``."""

    centres: list[list[float]]
    members: list[int]
    inertia: float


def move_centres(
    points: DataFrame, features: Sequence[str], centres: Centres
) -> KMeansIteration:
    """Assign every point to a cluster and update each centre to its cluster's mean. Empty clusters keep their centre."""
    cluster_stats = (
        assign_nearest_centre(points, features, centres)
        .groupBy("cluster")
        .agg(F.count("*"), F.sum("squared_distance"), F.array(*map(F.avg, features)))
        .collect()
    )
    updated_centres = [[float(value) for value in centre] for centre in centres]
    cluster_sizes, inertia = [0] * len(centres), 0.0
    for cluster, size, cost, mean in sorted(cluster_stats):
        updated_centres[cluster], cluster_sizes[cluster] = mean, size
        inertia += cost
    return KMeansIteration(updated_centres, cluster_sizes, inertia)
