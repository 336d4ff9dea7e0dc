"""Single-pass means and covariances for a fixed set of features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.names import quoted
from tillscope.functions.numeric import double_sql, is_finite
from tillscope.operators.kernels import as_matrix
from tillscope.session import create_local_dataframe


@dataclass(frozen=True)
class Moments:
    """The number of ``rows``, the ``means`` and the population ``covariance`` matrix."""

    rows: int
    means: np.ndarray
    covariance: np.ndarray


def _moments_from_outer_products(
    origin: np.ndarray, gram_matrix: np.ndarray
) -> Moments:
    """Compute moments from the summed outer products of ``(1, x - origin)``.

    Using one of the input rows as the origin keeps the sums small enough to avoid catastrophic cancellation,
    and makes them exactly zero for a constant feature.
    """
    num_rows = int(gram_matrix[0, 0])
    mean_products = gram_matrix / max(num_rows, 1)
    offset = mean_products[0, 1:]
    return Moments(
        num_rows, origin + offset, mean_products[1:, 1:] - np.outer(offset, offset)
    )


def compute_column_moments(df: DataFrame, features: Sequence[str]) -> Moments:
    """Compute the moments of a few non-null columns in a single aggregation, with one sum per column pair."""
    origin = np.array(
        df.selectExpr(*map(quoted, features)).first() or [0] * len(features),
        dtype=float,
    )
    shifted_exprs = [
        f"{quoted(name)} - {double_sql(value)}"
        for name, value in zip(features, origin, strict=True)
    ]
    terms_df = df.selectExpr(
        *(f"{term} AS x{index}" for index, term in enumerate(["1D", *shifted_exprs]))
    )
    pairs = list(combinations_with_replacement(range(len(features) + 1), 2))
    sums = terms_df.selectExpr(*(f"sum(x{a} * x{b})" for a, b in pairs)).first()
    gram_matrix = np.zeros((len(features) + 1,) * 2)
    for (a, b), total in zip(pairs, sums, strict=True):
        gram_matrix[a, b] = gram_matrix[b, a] = total or 0.0
    return _moments_from_outer_products(origin, gram_matrix)


def filter_complete_vectors(
    df: DataFrame, vector_col: str, num_features: int
) -> DataFrame:
    """Keep rows whose ``vector_col`` array has exactly ``num_features`` values, all finite."""
    return df.where(
        (F.size(vector_col) == num_features) & F.forall(vector_col, is_finite)
    )


def sum_outer_products(
    df: DataFrame, vector_col: str, origin: np.ndarray
) -> np.ndarray:
    """Sum the outer products of ``(1, vector_col - origin)`` per partition, then aggregate the matrices in Spark."""
    shape = (len(origin) + 1, len(origin) + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in batches:
            shifted = as_matrix(batch.column(0)) - origin
            augmented = np.column_stack([np.ones(len(shifted)), shifted])
            partial_sum += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "total": partial_sum.ravel()}
        )

    partials_df = df.select(vector_col).mapInArrow(
        compute_partial_sums, "cell bigint, total double"
    )
    entries = partials_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    gram_matrix = np.zeros(shape)
    gram_matrix.flat[entries["cell"].to_numpy()] = entries["total"].to_numpy()
    return gram_matrix


def compute_vector_moments(
    df: DataFrame, vector_col: str, num_features: int
) -> Moments:
    """Compute the moments of vectors too wide for a single aggregation. Expects ``filter_complete_vectors`` output."""
    origin = np.array(
        (df.select(vector_col).first() or [[0] * num_features])[0], dtype=float
    )
    return _moments_from_outer_products(
        origin, sum_outer_products(df, vector_col, origin)
    )


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``n``, the sample ``covariance`` and the Pearson ``correlation`` for every ordered pair of features."""
    moments = compute_column_moments(df, features)
    n, covariance = moments.rows, moments.covariance
    stddevs = np.sqrt(covariance.diagonal().clip(0))
    rows = []
    for a, b in product(range(len(features)), repeat=2):
        scale = stddevs[a] * stddevs[b]
        sample_covariance = covariance[a, b] * n / (n - 1) if n > 1 else None
        correlation = np.clip(covariance[a, b] / scale, -1, 1) if scale else None
        rows.append((features[a], features[b], n, sample_covariance, correlation))
    schema = "feature_a string, feature_b string, n bigint, covariance double, correlation double"
    return create_local_dataframe(df.sparkSession, rows, schema)
