"""Calibration and executor-side routines for LSH collision counting on random projections of unit vectors.

Two vectors collide on a projection if one lies in a window centred on the other. Similar vectors collide on most
projections, so only pairs with enough collisions are verified. See Huang et al., "Query-Aware Locality-Sensitive
Hashing for Approximate Nearest Neighbor Search" (2015).

A window contains a fixed fraction of all vectors, so counting alone is quadratic. Large groups are therefore first
split into cells (hash buckets) by the signs of additional projections, using as many independent *trees* (hash tables)
as the target recall requires.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillscope.llm.batches import to_list_array
from tillscope.llm.components import local_components

MAX_DEPTH = 40
MATCHES_SCHEMA = "id bigint, links bigint, root bigint"

# Window half-width, as a multiple of the distance between two unit vectors exactly at the similarity threshold.
_REACH = 1.5


@dataclass(frozen=True)
class Projections:
    """Finds pairs at cosine similarity ``threshold`` with probability ``recall``, and more similar pairs more often."""

    threshold: float
    recall: float
    count: int
    seed: int

    @property
    def half_window(self) -> float:
        return _REACH * math.sqrt(2 - 2 * self.threshold) + 1e-9

    @cached_property
    def min_collisions(self) -> int:
        """The highest collision cutoff that uses at most 10% of the false-negative budget. The trees use the rest."""
        p = math.erf(_REACH / math.sqrt(2))
        miss_rate = 0.0
        for collisions in range(self.count):
            miss_rate += (
                math.comb(self.count, collisions)
                * p**collisions
                * (1 - p) ** (self.count - collisions)
            )
            if miss_rate > (1 - self.recall) / 10:
                return collisions
        return self.count

    def trees(self, depth: int) -> int:
        """Return the number of trees of ``2 ** depth`` cells needed to reach the target recall."""
        p_same_cell = (1 - math.acos(self.threshold) / math.pi) ** depth
        return (
            1
            if p_same_cell == 1
            else math.ceil(math.log(0.9 * (1 - self.recall)) / math.log1p(-p_same_cell))
        )

    def cells(self, unit_vectors: np.ndarray, depth: int, tree: int) -> np.ndarray:
        """Return each vector's cell in one tree: the sign bits of ``depth`` projections, packed into an integer."""
        return (
            unit_vectors @ self.directions(unit_vectors.shape[1], depth, tree + 1) > 0
        ) @ 2 ** np.arange(depth)

    def with_cells(
        self, batches: Iterator[pa.RecordBatch], trees: range
    ) -> Iterator[pa.RecordBatch]:
        """Add ``cells``: a vector's cell in each of the ``trees`` its group uses. Each group must use at least one."""
        for batch in batches:
            shapes = np.column_stack(
                (batch["width"].to_numpy(), batch["depth"].to_numpy())
            )
            for width, depth in np.unique(shapes, axis=0).tolist():
                rows = batch.filter((shapes == (width, depth)).all(axis=1))
                unit_vectors = _unit_vectors(rows["vector"])
                cells = np.column_stack(
                    [
                        self.cells(unit_vectors, depth, tree)
                        for tree in trees
                        if tree < self.trees(depth)
                    ]
                )
                yield rows.append_column(
                    "cells",
                    to_list_array(
                        cells.ravel(), np.arange(len(rows) + 1) * cells.shape[1]
                    ),
                )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return each matched vector's match count and the lowest id in its connected component within the tile.

        A tile compares one block of a cell with another block or with itself. A pair is counted only in the first tree
        where it shares a cell, and each vector represents ``copies`` rows.
        """
        tile = tile.sort_by("id")
        ids, copies, blocks = (
            tile[name].to_numpy() for name in ("id", "copies", "block")
        )
        queries, stored = (
            np.flatnonzero(blocks == tile[side][0].as_py())
            for side in ("low_block", "high_block")
        )
        unit_vectors = _unit_vectors(tile["vector"])

        candidates = (
            self.collisions(unit_vectors[queries], unit_vectors[stored])
            >= self.min_collisions
        )
        if tile["low_block"][0] == tile["high_block"][0]:
            candidates &= queries[:, None] < stored

        rows = np.flatnonzero(candidates.any(axis=1))
        columns = np.flatnonzero(candidates.any(axis=0))
        is_similar = (
            unit_vectors[queries[rows]] @ unit_vectors[stored[columns]].T
            >= self.threshold
        )
        left, right = np.nonzero(is_similar & candidates[np.ix_(rows, columns)])
        left = queries[rows][left]
        right = stored[columns][right]
        left, right = self._first_meetings(
            unit_vectors, left, right, tile["depth"][0].as_py(), tile["tree"][0].as_py()
        )

        match_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
            right, copies[left], len(ids)
        )
        roots = ids[local_components(len(ids), left, right)]
        return pa.table(
            {"id": ids, "links": match_counts.astype(np.int64), "root": roots}
        ).filter(match_counts > 0)

    def collisions(self, queries: np.ndarray, stored: np.ndarray) -> np.ndarray:
        """Count the projections on which each stored vector falls within each query's window.

        ``prefix_bitsets[n]`` marks the n stored vectors with the lowest projections, so a window is the XOR of two.
        """
        directions = self.directions(queries.shape[1], self.count).T
        num_words = math.ceil(len(stored) / 64)
        one_hot = np.packbits(
            np.eye(len(stored), 64 * num_words, dtype=bool), axis=1
        ).view(np.uint64)
        prefix_bitsets = np.zeros((len(stored) + 1, num_words), np.uint64)
        counts = np.zeros(len(queries) * 64 * num_words, np.uint8)
        for centres, values in zip(
            directions @ queries.T, directions @ stored.T, strict=True
        ):
            order = np.argsort(values)
            np.cumsum(one_hot.take(order, axis=0), axis=0, out=prefix_bitsets[1:])
            starts = np.searchsorted(values[order], centres - self.half_window, "left")
            stops = np.searchsorted(values[order], centres + self.half_window, "right")
            counts += np.unpackbits(
                (
                    prefix_bitsets.take(stops, axis=0)
                    ^ prefix_bitsets.take(starts, axis=0)
                ).view(np.uint8)
            )
        return counts.reshape(len(queries), 64 * num_words)[:, : len(stored)]

    def directions(self, width: int, count: int, stream_id: int = 0) -> np.ndarray:
        """Generate Gaussian directions as columns, identical across tasks and independent for each ``stream_id``."""
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (width, count)
        )

    def _first_meetings(
        self,
        unit_vectors: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        depth: int,
        tree: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop pairs that already share a cell in a tree before ``tree``. Cells are recomputed only for paired rows."""
        paired_rows = np.flatnonzero(np.bincount(np.append(left, right)))
        cells = np.zeros(len(unit_vectors), np.int64)
        for earlier_tree in range(tree):
            if not len(left):
                break
            cells[paired_rows] = self.cells(
                unit_vectors[paired_rows], depth, earlier_tree
            )
            in_different_cells = cells[left] != cells[right]
            left = left[in_different_cells]
            right = right[in_different_cells]
        return left, right


def _unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    matrix = matrix / abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
