"""Compute the leading principal components of a basket matrix that is too wide to fit in memory.

Subspace iteration (Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011) only
needs to multiply the covariance matrix by a narrow block of basis vectors, stored as one row per
product. Rows for a bounded number of *common* products are broadcast to the baskets, which are
aggregated once and then only scanned. Rows for the remaining *rare* products are joined to their nonzero entries.
Neither the covariance matrix nor any product pairs are materialized.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.errors import ConvergenceError
from tillscope.operators.baskets import BasketMatrix, build_basket_matrix
from tillscope.operators.joins import Lookup, find_hot_keys, salted_join
from tillscope.operators.kernels import (
    as_lists,
    as_matrix,
    sparse_product,
    nonzero_indices,
)
from tillscope.operators.moments import sum_outer_products
from tillscope.session import (
    run_concurrently,
    repartition_by_row_count,
    create_local_dataframe,
    stage,
)

# Oversample the initial subspace with extra popular products and random directions.
# The random directions need a few iterations to capture components spread over many rare products.
_POPULAR_OVERSAMPLES = 7
_RANDOM_OVERSAMPLES = 8
_MIN_ITERATIONS = 3
# Maximum number of basis entries to broadcast (4 MiB of doubles). Does not affect the result.
_COMMON_ENTRIES = 2**19


@dataclass(frozen=True)
class BasketComponents:
    """PCA result. ``variances`` has one row per component, and ``loadings`` one per component and product."""

    variances: DataFrame
    loadings: DataFrame


@dataclass(frozen=True)
class _Subspace:
    """Iteration state: per-product basis entries (``axes``), ``variances`` and their upper bounds (``ceilings``)."""

    products: Lookup
    variances: np.ndarray
    ceilings: np.ndarray


@dataclass(frozen=True)
class _MatrixLayout:
    """The matrix staged for repeated multiplication.

    Product codes increase with popularity, and codes from ``first_common`` up are common. ``baskets`` holds each
    invoice's common products as offsets from that code (``places``); ``is_mixed`` flags invoices with rare products.
    If rare products exist, ``mixed`` holds only those baskets and ``rare`` holds their rare-product entries.
    """

    first_common: int
    baskets: DataFrame
    mixed: DataFrame | None = None
    rare: DataFrame | None = None
    hot_invoices: DataFrame | None = None


def basket_components(
    lines: DataFrame,
    num_components: int = 5,
    tolerance: float = 0.005,
    max_iterations: int = 1000,
    seed: int = 42,
) -> BasketComponents:
    """Compute the top principal components of the centred binary matrix built from ``filter_basket_lines`` output.

    Iteration stops when the estimated relative error of every variance is below ``tolerance``. Raises
    ``ConvergenceError`` if that takes more than ``max_iterations``.
    """
    matrix = build_basket_matrix(lines)
    num_components = max(
        0, min(num_components, matrix.products.rows, matrix.baskets - 1)
    )
    total_variance, subspace, layout = run_concurrently(
        lines.sparkSession,
        lambda: _total_variance(matrix) if num_components else 0.0,
        lambda: _init_subspace(
            matrix.products, num_components + _POPULAR_OVERSAMPLES, seed
        ),
        lambda: _build_matrix_layout(
            matrix, num_components + _POPULAR_OVERSAMPLES + _RANDOM_OVERSAMPLES
        ),
    )
    for iteration in range(1, max_iterations + 1) if total_variance else ():
        subspace = _refine_subspace(subspace, matrix, layout)
        upper_bounds = np.sort(subspace.ceilings)[::-1][:num_components]
        if iteration >= _MIN_ITERATIONS and all(
            upper_bounds <= subspace.variances[:num_components] * (1 + tolerance)
        ):
            break
        if iteration == max_iterations:
            raise ConvergenceError(
                f"the basket components had not settled after {max_iterations} iterations"
            )

    ranked_variances = enumerate(
        np.pad(subspace.variances, (0, num_components))[:num_components], start=1
    )
    rows = [
        (
            component,
            variance,
            total_variance,
            variance / total_variance if total_variance else None,
        )
        for component, variance in ranked_variances
    ]
    schema = (
        "component int, variance double, total_variance double, variance_ratio double"
    )
    loadings = subspace.products.table.select(
        "description", F.posexplode(F.slice("axes", 1, num_components))
    )
    return BasketComponents(
        create_local_dataframe(lines.sparkSession, rows, schema),
        loadings.selectExpr("pos + 1 AS component", "description", "col AS loading"),
    )


def _total_variance(matrix: BasketMatrix) -> float:
    (scaled_variance,) = matrix.products.table.selectExpr(
        f"sum(double(baskets) * ({matrix.baskets} - baskets))"
    ).first()
    return scaled_variance / (matrix.baskets * (matrix.baskets - 1))


def _init_subspace(products: Lookup, num_popular: int, seed: int) -> _Subspace:
    width = num_popular + _RANDOM_OVERSAMPLES
    top_products = products.table.orderBy(F.desc("baskets"), "description").take(
        num_popular
    )
    axis_exprs = [f"double(code = {product.code})" for product in top_products]
    axis_exprs += [
        f"xxhash64(description, {seed}, {axis}) / pow(2, 63)"
        for axis in range(len(top_products), width)
    ]
    axes = products.table.withColumn("axes", F.expr(f"array({', '.join(axis_exprs)})"))
    return _Subspace(Lookup.of(axes), np.zeros(width), np.zeros(width))


def _build_matrix_layout(matrix: BasketMatrix, width: int) -> _MatrixLayout:
    first_common = max(0, matrix.products.rows - max(1, _COMMON_ENTRIES // width))
    is_rare = F.col("code") < first_common
    product_indices = F.collect_list(
        F.when(~is_rare, F.col("code") - first_common).cast("int")
    )
    by_invoice = repartition_by_row_count(matrix.cells, "invoice_no").groupBy(
        "invoice_no"
    )
    baskets = stage(
        by_invoice.agg(
            product_indices.alias("places"), F.bool_or(is_rare).alias("is_mixed")
        ),
        "baskets",
    )
    if not first_common:
        return _MatrixLayout(first_common, baskets)
    mixed_baskets, rare_cells = run_concurrently(
        baskets.sparkSession,
        lambda: stage(baskets.where("is_mixed").drop("is_mixed"), "mixed_baskets"),
        lambda: stage(matrix.cells.where(is_rare), "rare_cells"),
    )
    hot_invoices = find_hot_keys(
        rare_cells.groupBy("invoice_no").agg(F.count("*").alias("work")), ["invoice_no"]
    )
    return _MatrixLayout(first_common, baskets, mixed_baskets, rare_cells, hot_invoices)


def _refine_subspace(
    subspace: _Subspace, matrix: BasketMatrix, layout: _MatrixLayout
) -> _Subspace:
    """Run one iteration: find the subspace's principal axes (Rayleigh-Ritz) and multiply them by the covariance.

    Vectors over all products are never collected to the driver. Each is represented as a linear combination of the
    stored ``columns``, so only their inner products are needed.
    """
    width = len(subspace.variances)
    state = Lookup.of(_multiply_by_gram_matrix(subspace.products, width, layout))
    gram = sum_outer_products(state.table, "columns", np.zeros(1 + 2 * width))[1:, 1:]
    basket_counts, axes, uncentred = np.split(
        np.eye(1 + 2 * width), [1, 1 + width], axis=1
    )
    cov_axes = (
        uncentred - basket_counts @ (basket_counts.T @ gram @ axes) / matrix.baskets
    ) / (matrix.baskets - 1)
    basis = _orthonormalization_matrix(axes.T @ gram @ axes)
    variances, rotation = np.linalg.eigh(basis.T @ axes.T @ gram @ cov_axes @ basis)
    significant_indices = np.flatnonzero(variances > 1e-10 * variances.max())[::-1]
    variances = variances[significant_indices]
    next_axes = cov_axes @ basis @ rotation[:, significant_indices]
    norms = np.sqrt(np.einsum("ia,ij,ja->a", next_axes, gram, next_axes))

    # Each variance's error is bounded by its residual norm, and is about residual^2 / the eigengap to the last axis.
    residuals = np.sqrt((np.square(norms) - np.square(variances)).clip(0))
    errors = np.square(residuals) / np.maximum(
        variances - variances[-1], residuals
    ).clip(1e-300)
    updated_products = state.table.withColumn(
        "axes", _linear_combinations(F.col("columns"), next_axes / norms)
    ).drop("columns")
    return _Subspace(
        replace(state, table=updated_products), variances, variances + errors
    )


def _multiply_by_gram_matrix(
    products: Lookup, width: int, layout: _MatrixLayout
) -> DataFrame:
    """Return ``columns`` per product: its basket count, then its rows of the basis V and of X'XV for the matrix X."""
    return (
        _gram_product_terms(products, width, layout)
        .groupBy("code")
        .agg(_vector_sum("images", width).alias("images"))
        .join(products.table, "code")
        .selectExpr(
            "description",
            "code",
            "baskets",
            "concat(array(double(baskets)), axes, images) AS columns",
        )
    )


def _gram_product_terms(
    products: Lookup, width: int, layout: _MatrixLayout
) -> DataFrame:
    """Return partial sums (``images``) of X'XV by product ``code``, from the scores XV of the baskets containing it."""
    first_common = layout.first_common
    common_products = (
        products.table.where(F.col("code") >= first_common)
        .select("code", "axes")
        .toArrow()
        .sort_by("code")
    )
    broadcast_axes = products.table.sparkSession.sparkContext.broadcast(
        np.asfortranarray(as_matrix(common_products["axes"]))
    )

    def compute_scores(
        product_indices: pa.Array, rare_scores: pa.Array | None = None
    ) -> np.ndarray:
        scores = sparse_product(
            *nonzero_indices(product_indices),
            len(product_indices),
            broadcast_axes.value,
        )
        return scores if rare_scores is None else scores + as_matrix(rare_scores)

    def sum_common_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros_like(broadcast_axes.value)
        is_present = np.zeros(len(broadcast_axes.value), bool)
        for batch in batches:
            basket_indices, product_indices = nonzero_indices(batch["places"])
            partial_sums += sparse_product(
                product_indices,
                basket_indices,
                len(partial_sums),
                compute_scores(*batch.columns),
            )
            is_present[product_indices] = True
        yield pa.record_batch(
            {
                "code": first_common + np.flatnonzero(is_present),
                "images": as_lists(partial_sums[is_present]),
            }
        )

    @F.arrow_udf("array<double>")
    def compute_total_scores(
        product_indices: pa.Array, rare_scores: pa.Array
    ) -> pa.Array:
        return as_lists(compute_scores(product_indices, rare_scores))

    schema = "code bigint, images array<double>"
    terms = (
        layout.baskets.where("NOT is_mixed")
        .select("places")
        .mapInArrow(sum_common_terms, schema)
    )
    if not first_common:
        return terms

    rare_products = products.where(F.col("code") < first_common)
    key_counts = rare_products.table.selectExpr("code", "baskets AS work")
    rare_entries = rare_products.select("code", "axes").attach(
        layout.rare, ["code"], work=key_counts
    )
    rare_scores = rare_entries.groupBy("invoice_no").agg(
        _vector_sum("axes", width).alias("rare_scores")
    )
    mixed_baskets = layout.mixed.join(rare_scores, "invoice_no")
    basket_scores = mixed_baskets.select(
        "invoice_no", compute_total_scores("places", "rare_scores").alias("images")
    )
    rare_terms = salted_join(
        layout.rare, basket_scores, ["invoice_no"], layout.hot_invoices
    ).select("code", "images")
    return terms.union(
        mixed_baskets.select("places", "rare_scores").mapInArrow(
            sum_common_terms, schema
        )
    ).union(rare_terms)


def _vector_sum(vector_column: str, width: int) -> Column:
    return F.expr(
        f"array({', '.join(f'sum({vector_column}[{axis}])' for axis in range(width))})"
    )


def _orthonormalization_matrix(gram: np.ndarray) -> np.ndarray:
    """Given the Gram matrix of a set of vectors, return the coefficients of an orthonormal basis for their span."""
    inverse_norms = 1 / np.sqrt(gram.diagonal())
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram * np.outer(inverse_norms, inverse_norms)
    )
    is_independent = eigenvalues > 1e-9
    return (
        inverse_norms[:, None]
        * eigenvectors[:, is_independent]
        / np.sqrt(eigenvalues[is_independent])
    )


def _linear_combinations(columns: Column, coefficients: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def multiply(rows: pa.Array) -> pa.Array:
        return as_lists(as_matrix(rows) @ coefficients)

    return multiply(columns)
