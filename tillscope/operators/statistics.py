"""Exact descriptive statistics for box plots, histograms and scatter plots.

Spark's exact ``percentile``, ``median`` and ``mode`` collect each group's values in one task. Here
values are counted first and ranked by ``with_running_totals``, so groups can be of any size. Null, NaN
and infinite values are ignored throughout.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.numeric import (
    finite_or_null,
    floor_to,
    is_finite,
    mean_of,
    truncate,
)
from tillscope.operators.joins import lookup_join
from tillscope.operators.ranking import with_running_totals
from tillscope.session import checkpoint_with_metrics

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Tukey fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5
# A value must exceed a fence by more than this, so that floating-point error does not create false outliers.
FENCE_TOLERANCE = 1e-9
_BINS_PER_CHUNK = 100_000


def _value_counts(
    df: DataFrame, value_col: str, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count each finite value as ``copies``. Other values become null with a count of 0, to preserve their group."""
    counts_df = df.groupBy(*by, finite_or_null(F.col(value_col)).alias("value")).agg(
        (F.sum(weight) if weight else F.count("*")).alias("copies")
    )
    return counts_df.withColumn("copies", F.expr("IF(value IS NULL, 0, copies)"))


def _quantile(probability: float) -> Column:
    """Build an aggregate over cumulative value counts that interpolates at position ``(n - 1) * probability``."""
    position = f"(copies_total - 1) * {probability}D"
    low, high = (
        f"max(double(value)) FILTER (WHERE {round_fn}({position}) BETWEEN copies_before AND copies_before + copies - 1)"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{low} + ({high} - {low}) * (max({position}) % 1)")


def _total_count() -> Column:
    return F.coalesce(F.sum("copies"), F.lit(0))


def _cumulative_value_counts(
    df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    return with_running_totals(
        _value_counts(df.where(is_finite(F.col(value_col))), value_col, by),
        ["value"],
        ["copies"],
        by,
    )


def _quartiles(cumulative_df: DataFrame, by: Sequence[str]) -> DataFrame:
    quartiles = [
        _quantile(probability).alias(name) for name, probability in QUARTILES.items()
    ]
    return with_fences(
        cumulative_df.groupBy(*by).agg(_total_count().alias("n"), *quartiles)
    )


def with_fences(quartiles_df: DataFrame) -> DataFrame:
    """Add ``low_fence`` and ``high_fence`` to rows that have ``q1`` and ``q3``."""
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return quartiles_df.withColumns(
        {"low_fence": F.col("q1") - margin, "high_fence": F.col("q3") + margin}
    )


def compute_fences(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, the exact ``q1``, ``median`` and ``q3``, and both fences for each group with a finite value."""
    return _quartiles(_cumulative_value_counts(df, value_col, by), by)


def fence_side(value: Column) -> Column:
    """Return ``low`` or ``high`` for a value outside the row's fences, otherwise null."""
    return F.when(F.col("low_fence") - value > FENCE_TOLERANCE, "low").when(
        value - F.col("high_fence") > FENCE_TOLERANCE, "high"
    )


def find_outliers(df: DataFrame, value_col: str) -> DataFrame:
    """Return the rows outside their ``low_fence`` or ``high_fence``, with the ``side`` and ``fence`` exceeded."""
    return (
        df.withColumn("side", fence_side(finite_or_null(F.col(value_col))))
        .where("side IS NOT NULL")
        .withColumn(
            "fence",
            F.when(F.col("side") == "low", F.col("low_fence")).otherwise(
                F.col("high_fence")
            ),
        )
        .drop("low_fence", "high_fence")
    )


def outliers(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows that are outliers within their group under the IQR rule."""
    fences_df = compute_fences(df, value_col, by).select(*by, "low_fence", "high_fence")
    return find_outliers(lookup_join(df, fences_df, by), value_col)


def box_summary(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, the quartiles, both whiskers and the ``outliers`` count for each group with a finite value.

    A whisker ends at the furthest value within the fence, but never inside the box. Groups with a
    null key are excluded.
    """
    cumulative_df = _cumulative_value_counts(df, value_col, by)
    is_inlier = fence_side(F.col("value")).isNull()
    inlier_value = F.when(is_inlier, F.col("value").cast("double"))
    return (
        lookup_join(
            cumulative_df.select(*by, "value", "copies"),
            _quartiles(cumulative_df, by),
            by,
        )
        .groupBy(*by)
        .agg(
            _total_count().alias("n"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.least(F.min(inlier_value), F.max("q1")).alias("whisker_low"),
            F.greatest(F.max(inlier_value), F.max("q3")).alias("whisker_high"),
            F.coalesce(F.sum(F.when(~is_inlier, F.col("copies"))), F.lit(0)).alias(
                "outliers"
            ),
        )
    )


def describe(
    df: DataFrame, value_col: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute ``n``, ``mean``, ``median``, ``mode`` (smallest on ties), sample ``variance`` and ``std`` per group.

    ``weight`` names an optional frequency weight column. A group without values has ``n`` 0 and nulls elsewhere.
    """
    counts_df = _value_counts(df, value_col, by, weight).withColumn(
        "mass", F.expr("double(value) * copies")
    )
    mean = F.try_divide("mass_total", "copies_total")
    deviation = F.col("value") - mean
    return (
        with_running_totals(counts_df, ["value"], ["copies", "mass"], by)
        .groupBy(*by)
        .agg(
            _total_count().alias("n"),
            F.max(mean).alias("mean"),
            _quantile(0.5).alias("median"),
            F.min_by("value", F.struct(-F.col("copies"), "value")).alias("mode"),
            F.try_divide(
                F.sum(F.col("copies") * deviation * deviation), _total_count() - 1
            ).alias("variance"),
        )
        .withColumn("std", F.sqrt("variance"))
    )


def frequency_table(
    df: DataFrame, value_col: str, width: int = 5, empty_bins: bool = True
) -> DataFrame:
    """Truncate the values to integers and count them in bins of size ``width``.

    Each bin has a ``bin_start``, ``label``, ``frequency``, ``percent`` and ``cumulative`` count. Only non-empty bins
    are sorted and summed. With ``empty_bins``, gaps are filled afterwards, and a value that overflows 64 bits raises
    an error naming that value. Without it, ``bin_start`` keeps the type of the values.
    """
    if width < 1:
        raise ValueError(f"width must be at least 1, not {width}")
    truncated = truncate(F.col(value_col))
    if empty_bins:
        error_msg = F.concat(
            F.lit(f"no interval within 64 bits holds {value_col} "),
            F.col(value_col).cast("string"),
        )
        truncated = F.coalesce(truncated.try_cast("long"), F.raise_error(error_msg))
    bin_start = floor_to(truncated, width).alias("bin_start")
    counts_df = (
        df.where(is_finite(F.col(value_col)))
        .groupBy(bin_start)
        .agg(F.count("*").alias("frequency"))
    )
    cumulative_df = with_running_totals(counts_df, ["bin_start"], ["frequency"])
    bins_df = cumulative_df.withColumn(
        "cumulative", F.expr("frequency_before + frequency")
    )
    if empty_bins:
        bins_df = bins_df.unionByName(
            _empty_bins(bins_df, width), allowMissingColumns=True
        )
    edges = F.col("bin_start"), F.col("bin_start") + (width - 1)
    edge_labels = [
        F.coalesce(edge.try_cast("long").cast("string"), edge.cast("string"))
        for edge in edges
    ]
    return bins_df.select(
        "bin_start",
        F.concat_ws("–", *edge_labels).alias("label"),
        "frequency",
        F.bround(100 * F.col("frequency") / F.col("frequency_total"), 2).alias(
            "percent"
        ),
        "cumulative",
    )


def _empty_bins(bins_df: DataFrame, width: int) -> DataFrame:
    """Generate empty bins between consecutive bins, joined on cumulative count. Long gaps are split across tasks."""
    next_bins_df = bins_df.selectExpr(
        "frequency_before AS cumulative", f"bin_start - {width} AS last"
    )
    chunk_span = _BINS_PER_CHUNK * width
    return (
        bins_df.join(next_bins_df, "cumulative")
        .where("bin_start < last")
        .withColumn(
            "first",
            F.expr(f"explode(sequence(bin_start + {width}, last, {chunk_span}L))"),
        )
        .repartition("first")
        .withColumn(
            "bin_start",
            F.expr(
                f"explode(sequence(first, first + least(last - first, {chunk_span - 1}), {width}L))"
            ),
        )
        .selectExpr("bin_start", "0L AS frequency", "frequency_total", "cumulative")
    )


def paired(df: DataFrame, x: str, y: str) -> DataFrame:
    """Keep the rows where both columns are finite, so that missing values cannot misalign the pairs."""
    return df.where(is_finite(F.col(x)) & is_finite(F.col(y)))


def scatter_points(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return each distinct (x, y) pair with its row count as ``points``."""
    return paired(df, x, y).groupBy(x, y).agg(F.count("*").alias("points"))


def scatter_density(
    df: DataFrame, x: str, y: str, x_width: int, y_width: int
) -> DataFrame:
    """Count the ``points`` in each non-empty grid cell, identified by its lower edges ``x_from`` and ``y_from``.

    ``share`` is the fraction of all points, and ``column_share`` the fraction of those with the same ``x_from``.
    """
    edges = floor_to(F.col(x), x_width).alias("x_from"), floor_to(
        F.col(y), y_width
    ).alias("y_from")
    cells_df, metrics = checkpoint_with_metrics(
        paired(df, x, y).groupBy(*edges).agg(F.count("*").alias("points")),
        total=F.sum("points"),
    )
    x_totals_df = cells_df.groupBy("x_from").agg(F.sum("points").alias("in_column"))
    return lookup_join(cells_df, x_totals_df, ["x_from"]).select(
        *cells_df.columns,
        (F.col("points") / F.lit(metrics["total"])).alias("share"),
        (F.col("points") / F.col("in_column")).alias("column_share"),
    )


def fit_linear_trend(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Regress y on x per group, returning ``n``, Pearson's ``correlation``, ``slope`` and ``intercept``.

    Constant columns are detected by comparing min and max, since rounding can give them a tiny nonzero variance.
    """
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    slope = F.when(y_varies, F.try_divide(F.covar_pop(x, y), F.var_pop(x))).otherwise(
        0.0
    )
    regression_stats = {
        "correlation": F.when(
            y_varies, F.try_divide(slope * F.stddev_pop(x), F.stddev_pop(y))
        ),
        "slope": slope,
        "intercept": mean_of(y) - slope * mean_of(x),
    }
    agg_exprs = [
        F.when(x_varies, expr).alias(name) for name, expr in regression_stats.items()
    ]
    return paired(df, x, y).groupBy(*by).agg(F.count("*").alias("n"), *agg_exprs)
