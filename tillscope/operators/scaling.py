"""Mean imputation, min-max scaling and standard scaling.

``pyspark.ml`` divides by the sample standard deviation and maps a constant column to 0.5. These
operators use the population standard deviation and map a constant column to 0.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.numeric import finite_or_null, mean_of
from tillscope.operators.joins import lookup_join
from tillscope.session import checkpoint_with_metrics


@dataclass(frozen=True)
class ScalerStats:
    """Fitted statistics for one column. Every field is ``None`` if the column had no finite value."""

    mean: float | None
    deviation: float | None
    minimum: float | None
    maximum: float | None

    def standardize(self, value: Column) -> Column:
        """Return the z-score. A standard deviation of zero is treated as 1."""
        return (value - _double_literal(self.mean)) / (self.deviation or 1.0)

    def normalize(self, value: Column) -> Column:
        """Scale so the minimum is 0 and the maximum is 1, without clipping. A range of zero is treated as 1."""
        value_range = None if self.minimum is None else self.maximum - self.minimum
        return (value - _double_literal(self.minimum)) / (value_range or 1.0)


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")


def _to_finite_double(value: Column) -> Column:
    return finite_or_null(value.cast("double"))


def _summary(value: Column) -> Column:
    """Aggregate the ``ScalerStats`` fields. A constant column gets zero deviation regardless of rounding error."""
    return F.struct(
        mean_of(value).alias("mean"),
        F.least(F.stddev_pop(value), F.max(value) - F.min(value)).alias("deviation"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
    )


def _scale_aggregates(columns: Sequence[str]) -> dict[str, Column]:
    finite_values = [_to_finite_double(F.col(name)) for name in columns]
    return {
        "summaries": F.array(*map(_summary, finite_values)),
        "present": F.array(*map(F.count, finite_values)),
        "rows": F.count("*"),
    }


def _build_scales(
    columns: Sequence[str], summaries: Sequence, present: Sequence[int], rows: int
) -> dict[str, ScalerStats]:
    """Build post-imputation statistics. Mean imputation only scales the variance, by the non-missing fraction."""
    return {
        name: ScalerStats(
            mean, stddev and stddev * math.sqrt(count / rows), minimum, maximum
        )
        for name, (mean, stddev, minimum, maximum), count in zip(
            columns, summaries, present, strict=True
        )
    }


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalerStats]:
    """Compute, in one pass, the statistics that each column will have after mean imputation."""
    return _build_scales(columns, *df.agg(*_scale_aggregates(columns).values()).first())


def checkpoint_with_scales(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, ScalerStats]]:
    """Checkpoint ``df`` and compute the ``fit_scales`` statistics in the same pass."""
    checkpointed, metrics = checkpoint_with_metrics(df, **_scale_aggregates(columns))
    return checkpointed, _build_scales(columns, **metrics)


def standardize(
    df: DataFrame, scales: Mapping[str, ScalerStats], suffix: str = "_z"
) -> DataFrame:
    """Add the z-score of each column in ``scales`` as ``<column><suffix>``."""
    return df.withColumns(
        {
            name + suffix: stats.standardize(F.col(name))
            for name, stats in scales.items()
        }
    )


def normalize(
    df: DataFrame, scales: Mapping[str, ScalerStats], suffix: str = "_norm"
) -> DataFrame:
    """Add the min-max scaled value of each column in ``scales`` as ``<column><suffix>``."""
    return df.withColumns(
        {name + suffix: stats.normalize(F.col(name)) for name, stats in scales.items()}
    )


def _impute_columns(df: DataFrame, fill_values: Mapping[str, Column]) -> DataFrame:
    imputed_flags = [
        (_to_finite_double(F.col(name)).isNull() & fill.isNotNull()).cast("int")
        for name, fill in fill_values.items()
    ]
    imputed_columns = {
        name: F.coalesce(_to_finite_double(F.col(name)), fill)
        for name, fill in fill_values.items()
    }
    return df.withColumns(
        imputed_columns | {"filled_cells": sum(imputed_flags, F.lit(0))}
    )


def fill_with_means(df: DataFrame, scales: Mapping[str, ScalerStats]) -> DataFrame:
    """Replace null, NaN and infinite values with the column mean, counting them in ``filled_cells``."""
    return _impute_columns(
        df, {name: _double_literal(stats.mean) for name, stats in scales.items()}
    )


def fill_with_group_means(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Like ``fill_with_means``, but use the group mean, or the global mean if the group has no finite value."""
    means = {f"_mean_{name}": F.avg(_to_finite_double(F.col(name))) for name in columns}
    checkpointed, global_means = checkpoint_with_metrics(df, **means)
    group_means = checkpointed.groupBy(*by).agg(
        *(mean.alias(name) for name, mean in means.items())
    )
    fill_values = {
        name: F.coalesce(
            f"_mean_{name}", _double_literal(global_means[f"_mean_{name}"])
        )
        for name in columns
    }
    return _impute_columns(
        lookup_join(checkpointed, group_means, by, "left"), fill_values
    ).select(*df.columns, "filled_cells")


def fit_group_scales(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return one row per group, with a ``<column>_scale`` struct of mean, deviation, minimum and maximum."""
    return df.groupBy(*by).agg(
        *(
            _summary(_to_finite_double(F.col(name))).alias(f"{name}_scale")
            for name in columns
        )
    )


def scale_by_group(
    df: DataFrame, scales: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add ``<column>_norm`` and ``<column>_z`` using the per-group statistics from ``fit_group_scales``."""
    scaled = {}
    for name in columns:
        value, stats = F.col(name), F.col(f"{name}_scale")
        value_range = stats["maximum"] - stats["minimum"]
        scaled[f"{name}_norm"] = (value - stats["minimum"]) / F.coalesce(
            F.nullifzero(value_range), F.lit(1.0)
        )
        scaled[f"{name}_z"] = (value - stats["mean"]) / F.coalesce(
            F.nullifzero(stats["deviation"]), F.lit(1.0)
        )
    return lookup_join(df, scales, by).select(
        *df.columns, *(value.alias(name) for name, value in scaled.items())
    )
