"""Customer segmentation: fitting on an RFM table, scoring against a saved model, and profiling segments."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.bands import INCOME_BANDS
from tillscope.functions.numeric import finite_or_null
from tillscope.operators.centres import (
    Centres,
    assign_nearest_centre_from_column,
    assign_nearest_centre,
)
from tillscope.operators.joins import lookup_join
from tillscope.operators.kmeans import (
    KMeans,
    KMeansModel,
    compute_agreement_scores,
    assign_clusters_per_model,
)
from tillscope.operators.rfm import MEASURES, RFM_COLUMNS, compute_current_and_prior_rfm
from tillscope.operators.scaling import (
    checkpoint_with_scales,
    fit_scales,
    fit_group_scales,
    scale_by_group,
    standardize,
)
from tillscope.operators.silhouette import estimate_silhouette, overall_silhouette
from tillscope.operators.statistics import compute_fences
from tillscope.session import checkpoint, create_local_dataframe

Z_SCORE_COLUMNS = tuple(f"{name}_z" for name in MEASURES)
SCALED_COLUMNS = tuple(f"{name}_scaled" for name in MEASURES)
CENTRE_SCHEMA = ", ".join(f"centre_{name} double" for name in MEASURES)

# An outlier must exceed the upper fence by more than this, since sums of prices carry rounding error.
_OUTLIER_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SegmentModel:
    """A fixed model that divides each customer's measures by ``scales`` and assigns the nearest centre."""

    scales: Sequence[float]
    centres: Centres

    def locate(self, rfm: DataFrame, prefix: str = "") -> DataFrame:
        """Add ``SCALED_COLUMNS`` by dividing each ``<prefix><measure>`` column by its scale."""
        column_specs = zip(SCALED_COLUMNS, MEASURES, self.scales, strict=True)
        return rfm.withColumns(
            {
                name: F.col(prefix + measure) / scale
                for name, measure, scale in column_specs
            }
        )

    def assign(self, rfm: DataFrame, prefix: str = "") -> DataFrame:
        """Add ``SCALED_COLUMNS``, ``segment``, ``squared_distance`` and the ``margin`` to the second-nearest centre."""
        assigned = assign_nearest_centre(
            self.locate(rfm, prefix), SCALED_COLUMNS, self.centres, "segment"
        )
        return assigned.selectExpr(
            "* EXCEPT (distances)",
            "get(sort_array(distances), 1) - squared_distance AS margin",
        )


# The default model. Its segments are best, regular, occasional and lapsed customers.
STANDARD_MODEL = SegmentModel(
    scales=(100, 5, 5000),
    centres=((0.4, 4, 4), (0.6, 1.2, 1), (2, 0.4, 0.4), (5, 0.5, 0.3)),
)


def standardize_rfm(rfm: DataFrame) -> DataFrame:
    """Add the z-scores of the three RFM measures as ``Z_SCORE_COLUMNS``."""
    return standardize(rfm, fit_scales(rfm, MEASURES))


def candidate_k_range(points: DataFrame, max_k: int) -> range:
    """Return the values of k up to ``max_k`` for which the silhouette is defined: 2 to n - 1 for n points."""
    return range(2, len(points.select("customer_id").take(max_k + 1)))


def compute_k_selection_metrics(
    points: DataFrame, models: Sequence[KMeansModel]
) -> DataFrame:
    """Return each model's ``centres``, ``inertia`` and ``silhouette`` on standardized points, for choosing k.

    If there are fewer than ``k`` distinct points, the centres are padded to ``k`` by repeating the last one.
    """
    rows = []
    if models:
        cluster_scores = estimate_silhouette(
            assign_clusters_per_model(points, Z_SCORE_COLUMNS, models),
            Z_SCORE_COLUMNS,
            "cluster",
            ["k"],
        )
        silhouettes = {
            row.k: row.silhouette
            for row in overall_silhouette(cluster_scores, ["k"]).collect()
        }
        for model in models:
            centres = [
                *model.centres,
                *[model.centres[-1]] * (model.k - len(model.centres)),
            ]
            rows.append((model.k, centres, model.inertia, silhouettes[model.k]))
    schema = "k int, centres array<array<double>>, inertia double, silhouette double"
    return create_local_dataframe(points.sparkSession, rows, schema)


def evaluate_seed_stability(
    points: DataFrame, seeds: Sequence[int], k: int = 4
) -> DataFrame:
    """Fit standardized points with one initialization per seed and report each fit's ``agreement`` with the first."""
    models = KMeans(Z_SCORE_COLUMNS, "customer_id", [k], seeds, starts=1).fit(points)
    scored_models = zip(
        models, compute_agreement_scores(points, Z_SCORE_COLUMNS, models), strict=True
    )
    rows = [
        (model.seed, model.centres, model.inertia, agreement)
        for model, agreement in scored_models
    ]
    schema = "seed int, centres array<array<double>>, inertia double, agreement double"
    return create_local_dataframe(points.sparkSession, rows, schema)


def cluster_without_outliers(rfm: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Flag accounts above the upper Tukey fence of frequency or monetary as ``outlier``, and cluster the rest."""
    unpivoted = rfm.select(F.col("frequency").cast("double"), "monetary").unpivot(
        [], None, "measure", "size"
    )
    is_outlier = F.lit(False)
    for measure, upper_fence in (
        compute_fences(unpivoted, "size", ["measure"])
        .select("measure", "high_fence")
        .collect()
    ):
        is_outlier |= F.col(measure) - upper_fence > _OUTLIER_TOLERANCE
    flagged = rfm.withColumn("outlier", is_outlier)
    points = standardize(flagged, fit_scales(flagged.where("NOT outlier"), MEASURES))
    (model,) = KMeans(Z_SCORE_COLUMNS, "customer_id", [k], [seed]).fit(
        points.where("NOT outlier")
    )
    assigned = assign_nearest_centre(points, Z_SCORE_COLUMNS, model.centres)
    return assigned.selectExpr(
        *RFM_COLUMNS, "outlier", "IF(outlier, NULL, cluster) AS cluster"
    )


def cluster_per_group(
    rfm: DataFrame, by: Sequence[str], k: int = 4, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Standardize and cluster each group independently. Return the assignments and each group's scales and centres."""
    scales = checkpoint(fit_group_scales(rfm, MEASURES, by))
    points = checkpoint(
        scale_by_group(rfm, scales, MEASURES, by).select(
            *by, *RFM_COLUMNS, *Z_SCORE_COLUMNS
        )
    )
    models = KMeans(Z_SCORE_COLUMNS, "customer_id", [k], [seed]).fit_per_group(
        points, by
    )
    assigned = assign_nearest_centre_from_column(
        lookup_join(points, models.select(*by, "centres"), by),
        Z_SCORE_COLUMNS,
        "centres",
        k,
    )
    return assigned.select(*by, *RFM_COLUMNS, "cluster"), scales.join(models, list(by))


def profiles(assigned: DataFrame, cluster_col: str) -> DataFrame:
    """Compute per-cluster ``customers``, ``inertia``, and each ``mean_<measure>`` with its z-score across clusters."""
    means = assigned.groupBy(cluster_col).agg(
        F.count("*").alias("customers"),
        F.sum("squared_distance").alias("inertia"),
        *(F.avg(name).alias(name) for name in MEASURES),
    )
    standardized = standardize(*checkpoint_with_scales(means, MEASURES))
    return standardized.withColumnsRenamed({name: f"mean_{name}" for name in MEASURES})


def compute_segment_migration(
    lines: DataFrame, cutoff: str, model: SegmentModel = STANDARD_MODEL
) -> DataFrame:
    """Count the ``customers`` for each transition from a segment before ``cutoff`` to a current segment.

    New customers have ``NO_CLUSTER`` as their ``from_segment``. ``share`` is the fraction within each ``from_segment``.
    """
    prior = model.assign(compute_current_and_prior_rfm(lines, cutoff), "earlier_")
    current = model.assign(prior.selectExpr(*MEASURES, "segment AS from_segment"))
    transitions = current.groupBy(
        "from_segment", F.col("segment").alias("to_segment")
    ).agg(F.count("*").alias("customers"))
    return transitions.withColumn(
        "share",
        F.col("customers")
        / F.sum("customers").over(Window.partitionBy("from_segment")),
    )


def summarize_demographics(assigned: DataFrame, people: DataFrame) -> DataFrame:
    """Aggregate customer count, mean age and mean monetary by ``segment`` and the latest form's income ``band``."""
    latest_forms = (
        people.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *(F.max_by(name, "person_id").alias(name) for name in ("edad", "ingresos"))
        )
    )
    return (
        assigned.join(latest_forms, "customer_id", "left")
        .groupBy(
            "segment",
            F.coalesce(INCOME_BANDS.label(F.col("ingresos")), F.lit("none")).alias(
                "band"
            ),
        )
        .agg(
            F.count("*").alias("customers"),
            F.avg(finite_or_null(F.col("edad"))).alias("mean_age"),
            F.avg("monetary").alias("mean_monetary"),
        )
    )


def segment_sizes(rfm: DataFrame, model: SegmentModel = STANDARD_MODEL) -> DataFrame:
    """Return ``customers`` and ``total_monetary`` for every segment, including empty ones."""
    segment_totals = (
        model.assign(rfm).groupBy("segment").agg(F.count("*"), F.sum("monetary"))
    )
    sizes = {row.segment: row for row in segment_totals.collect()}
    rows = [
        sizes.get(segment, (segment, 0, 0.0)) for segment in range(len(model.centres))
    ]
    return create_local_dataframe(
        rfm.sparkSession, rows, "segment int, customers bigint, total_monetary double"
    )
