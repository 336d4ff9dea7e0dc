"""Principal component analysis (PCA) of standardized features.

``pyspark.ml``'s PCA does not centre the rows that it projects, and the signs of its axes are arbitrary.
This model centres and scales, uses deterministic signs, and is fitted from ``Moments`` computed in one pass.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.names import quoted
from tillscope.functions.numeric import double_sql
from tillscope.operators.kernels import as_matrix
from tillscope.operators.moments import Moments, compute_column_moments


@dataclass(frozen=True)
class ComponentModel:
    """A fitted PCA: feature means, population standard deviations, and unit ``axes`` by descending ``variances``."""

    means: list[float]
    deviations: list[float]
    axes: list[list[float]]
    variances: list[float]

    @classmethod
    def from_moments(cls, moments: Moments) -> "ComponentModel":
        """Fit the model, orienting each axis so that its largest-magnitude loading (the first, if tied) is positive."""
        deviations = np.sqrt(moments.covariance.diagonal().clip(0))
        scale_factors = _safe_reciprocal(deviations)
        variances, eigenvectors = np.linalg.eigh(
            moments.covariance * np.outer(scale_factors, scale_factors)
        )
        axes = eigenvectors.T[::-1]
        largest_loadings = np.take_along_axis(
            axes, np.abs(axes).round(12).argmax(axis=1)[:, None], axis=1
        )
        params = (
            moments.means,
            deviations,
            axes * np.sign(largest_loadings),
            variances[::-1].clip(0),
        )
        return cls(*(param.tolist() for param in params))

    @property
    def variance_ratios(self) -> list[float]:
        """The explained variance ratio of each component; empty if all features are constant."""
        total = sum(self.variances)
        return [variance / total for variance in self.variances] if total else []

    def components_for(self, variance_threshold: float) -> int:
        """Return the fewest leading components whose cumulative variance ratio reaches ``variance_threshold``."""
        explained_before = np.cumsum([0.0, *self.variance_ratios])[:-1]
        return int((explained_before < variance_threshold - 1e-12).sum())


def _safe_reciprocal(deviations: Sequence[float]) -> np.ndarray:
    return np.array([1 / deviation if deviation else 0.0 for deviation in deviations])


def fit_components(df: DataFrame, features: Sequence[str]) -> ComponentModel:
    """Fit a PCA model to the ``features`` columns, which must have no missing values."""
    return ComponentModel.from_moments(compute_column_moments(df, features))


def component_names(num_components: int) -> list[str]:
    """Return the component column names: ``pc1``, ``pc2`` and so on."""
    return [f"pc{number}" for number in range(1, num_components + 1)]


def project(
    df: DataFrame,
    features: Sequence[str],
    model: ComponentModel,
    num_components: int = 2,
) -> DataFrame:
    """Add scores for the first ``num_components`` components, and the squared reconstruction error as ``residual``."""
    if not 1 <= num_components <= len(features):
        raise ValueError(
            f"{len(features)} features have 1 to {len(features)} components, not {num_components}"
        )
    names = component_names(num_components)
    z_scores = [
        f"(({quoted(name)} - {double_sql(mean)}) * {double_sql(scale_factor)})"
        for name, mean, scale_factor in zip(
            features, model.means, _safe_reciprocal(model.deviations), strict=True
        )
    ]
    score_cols = {
        name: F.expr(
            " + ".join(
                f"{z} * {double_sql(loading)}"
                for z, loading in zip(z_scores, axis, strict=True)
            )
        )
        for name, axis in zip(names, model.axes[:num_components], strict=True)
    }
    squared_norm, projected_squared_norm = (
        " + ".join(f"{term} * {term}" for term in terms) for terms in (z_scores, names)
    )
    return df.withColumns(score_cols).withColumn(
        "residual", F.expr(f"greatest({squared_norm} - ({projected_squared_norm}), 0D)")
    )


def project_vectors(
    df: DataFrame, key: str, vector_col: str, model: ComponentModel, num_components: int
) -> DataFrame:
    """Return one row per ``key`` and ``component`` with its ``score``, for vectors too wide for SQL expressions."""
    means = np.array(model.means)
    projection_matrix = (
        np.array(model.axes)[:num_components] * _safe_reciprocal(model.deviations)
    ).T
    ratios = np.array(model.variance_ratios[:num_components])

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (as_matrix(batch.column(vector_col)) - means) @ projection_matrix
            row_indices, component_indices = np.indices(
                scores.shape, dtype=np.int32
            ).reshape(2, scores.size)
            yield pa.record_batch(
                [
                    batch.column(key).take(row_indices),
                    component_indices + 1,
                    scores.ravel(),
                    ratios[component_indices],
                ],
                names=[key, "component", "score", "variance_ratio"],
            )

    schema = f"{df.select(key).schema.toDDL()}, component int, score double, variance_ratio double"
    return df.select(key, vector_col).mapInArrow(project_batches, schema)
