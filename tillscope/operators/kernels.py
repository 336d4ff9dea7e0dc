"""The NumPy steps that run inside tasks, each on a block of bounded size.

The module is pickled by value, so executors need NumPy and Arrow but no copy of this package.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DISTANCE_BATCH_SIZE = 2**15
# A start is only a proposal, so it need not be a fixed point of the candidates.
_INIT_ITERATIONS = 100


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix of doubles."""
    return np.asarray(pc.list_flatten(vectors), dtype=float).reshape(len(vectors), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as a column with a list for each row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def nonzero_indices(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the column of every 1 in a 0/1 matrix that is given as each row's list of columns."""
    rows = np.repeat(np.arange(len(lists)), np.asarray(pc.list_value_length(lists)))
    return rows, np.asarray(pc.list_flatten(lists), dtype=np.intp)


def sparse_product(
    rows: np.ndarray, columns: np.ndarray, height: int, dense: np.ndarray
) -> np.ndarray:
    """The 0/1 matrix of ``height`` rows that has these ``true_cells``, times ``dense``."""
    return np.array(
        [np.bincount(rows, vector[columns], height) for vector in dense.T], dtype=float
    ).T


def nearest_anchors(
    points: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each point of few coordinates, the nearest anchor, the first of equals, and the squared distance to it."""
    places = np.empty(len(points), np.intp)
    step = max(1, _DISTANCE_BATCH_SIZE // len(anchors))
    axes = np.ascontiguousarray(anchors.T)
    for rows in (slice(start, start + step) for start in range(0, len(points), step)):
        squared = sum(
            np.square(own[:, None] - axis)
            for own, axis in zip(points[rows].T, axes, strict=True)
        )
        places[rows] = squared.argmin(axis=1)
    return places, np.square(points - anchors[places]).sum(axis=1)


def squared_distances(points: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """The squared distance from every point to every anchor.

    A matrix product does the bulk; the few results that it leaves to cancellation are redone directly.
    """
    lengths = np.einsum("ij,ij->i", points, points)[:, None]
    squared = -2 * points @ anchors.T
    squared += lengths
    squared += np.einsum("ij,ij->i", anchors, anchors)
    rows, columns = np.divmod(np.flatnonzero(squared <= 1e-8 * lengths), len(anchors))
    squared[rows, columns] = np.square(points[rows] - anchors[columns]).sum(axis=1)
    return squared


def distance_sums(first: pa.Table, second: pa.Table) -> tuple[pa.Table, pa.Table]:
    """For the cells of each of two blocks, the summed distances to the members of each ``other`` cluster in the other.

    A cell has a ``cluster``, by which blocks are sorted, and ``members`` with a ``mean`` and a ``variance``. The mean
    distance between two cells' members is at ``least`` the distance d of their means, and at ``most``
    sqrt(d^2 + both variances). Each distance is computed once, and summed along both axes.
    """
    means, variances, members, starts = zip(
        *map(_cell_arrays, (first, second)), strict=True
    )
    are_points = not (variances[0].any() or variances[1].any())
    across = np.zeros((2, len(first), len(starts[1])))
    down = np.zeros((2, len(second), len(starts[0])))
    cuts = np.union1d(
        starts[0], range(0, len(first), max(32, _DISTANCE_BATCH_SIZE // len(second)))
    )
    for rows in map(slice, cuts, [*cuts[1:], len(first)]):
        squared = squared_distances(means[0][rows], means[1])
        if are_points:
            bounds = [(..., squared)]
        else:
            bounds = [
                (0, squared),
                (1, squared + variances[0][rows, None] + variances[1]),
            ]
        for end, bound in bounds:
            distances = np.sqrt(bound)
            across[end, rows, :] = np.add.reduceat(
                distances * members[1], starts[1], axis=1
            )
            down[end, :, np.searchsorted(starts[0], rows.start, "right") - 1] += (
                members[0][rows] @ distances
            )
    return _build_cluster_sums_table(
        first, second, starts[1], across
    ), _build_cluster_sums_table(second, first, starts[0], down)


def _cell_arrays(block: pa.Table) -> tuple[np.ndarray, ...]:
    starts = np.unique(
        block["cluster"].combine_chunks().dictionary_encode().indices, return_index=True
    )[1]
    return (
        as_matrix(block["mean"]),
        block["variance"].to_numpy(),
        block["members"].to_numpy().astype(float),
        starts,
    )


def _build_cluster_sums_table(
    scored: pa.Table, opposite: pa.Table, starts: np.ndarray, sums: np.ndarray
) -> pa.Table:
    cells, clusters = np.indices(sums.shape[1:]).reshape(2, -1)
    own = scored.drop_columns("mean").take(cells)
    others = np.add.reduceat(opposite["members"].to_numpy(), starts)[clusters]
    columns = [
        *own.columns,
        opposite["cluster"].take(starts[clusters]),
        *sums.reshape(2, -1),
        others,
    ]
    return pa.table(columns, [*own.column_names, "other", "least", "most", "others"])


def init_centres(
    sample: np.ndarray, weights: np.ndarray, k: int, seed: int, starts: int
) -> list[list[list[float]]]:
    """The distinct outcomes of several k-means++ starts on weighted points, each in sorted order.

    There are fewer than ``k`` centres if there are fewer distinct points.
    """
    random = np.random.default_rng(seed % 2**32)
    outcomes = {}
    for _ in range(starts):
        centres = _run_lloyd_iterations(
            sample,
            weights,
            _kmeans_plus_plus(sample, weights, k, random),
            _INIT_ITERATIONS,
        )
        centres = centres[np.lexsort(centres.round(9).T[::-1])]
        outcomes[centres.tobytes()] = centres.tolist()
    return list(outcomes.values())


def _kmeans_plus_plus(
    sample: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator
) -> np.ndarray:
    chosen = [random.choice(len(sample), p=weights / weights.sum())]
    gaps = squared_distances(sample[chosen], sample)[0]
    while len(chosen) < k and gaps @ weights > 0:
        tried = random.choice(len(sample), size=4, p=weights * gaps / (gaps @ weights))
        outcomes = np.minimum(gaps, squared_distances(sample[tried], sample))
        best = (outcomes @ weights).argmin()
        chosen.append(tried[best])
        gaps = outcomes[best]
    return sample[chosen]


def _run_lloyd_iterations(
    sample: np.ndarray, weights: np.ndarray, centres: np.ndarray, iterations: int
) -> np.ndarray:
    weighted = np.ascontiguousarray(sample.T * weights)
    for _ in range(iterations):
        labels = (sample @ centres.T - np.square(centres).sum(axis=1) / 2).argmax(
            axis=1
        )
        mass = np.bincount(labels, weights)
        totals = np.column_stack([np.bincount(labels, axis) for axis in weighted])
        previous = centres
        centres = totals[mass > 0] / mass[mass > 0, None]
        if np.array_equal(previous, centres):
            break
    return centres
