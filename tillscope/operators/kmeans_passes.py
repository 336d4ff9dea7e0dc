"""Per-pass logic for fitting k-means to one group of points: partial aggregation in tasks, then the model update.

Initialisation follows Bahmani et al., "Scalable K-Means++" (2012). A few passes sample candidate centres from all
points, favouring those far from earlier candidates, and one more weights each candidate by the number of points nearest
to it. Initialisations are computed from the weighted candidates and ranked by their inertia on all points. The best is
iterated until it converges.

The module is pickled by value, so executors need NumPy and Arrow but no copy of this package.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import cloudpickle

from tillscope.operators.kernels import (
    as_lists,
    as_matrix,
    nearest_anchors,
    init_centres,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLING_PASSES = 3
CLUSTER_STATS_SCHEMA = (
    "trial int, slot int, members bigint, newcomers bigint, inertia double, total array<double>, score double, "
    "point array<double>"
)
TRIALS_SCHEMA = (
    "array<struct<seed: int, proposal: array<array<double>>, k: int, centres: array<array<double>>, inertia: double, "
    "shift: double, settled: boolean>>"
)

# Distances up to this size are treated as floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9


class KMeansTrial(NamedTuple):
    """The training state of one model.

    The next pass computes distances to ``proposal``, which initially holds the sampled candidates. Once ``centres`` is
    set, ``proposal`` holds their cluster means and ``shift`` is the largest distance between a centre and its mean.
    """

    seed: int
    proposal: Sequence[Sequence[float]] = ()
    k: int | None = None
    centres: Sequence[Sequence[float]] = ()
    inertia: float = 0.0
    shift: float | None = None
    settled: bool = False


@dataclass(frozen=True)
class KMeansPasses:
    """The aggregation and update steps of each pass, with the ``KMeans`` settings they need."""

    ks: Sequence[int]
    starts: int
    candidates: int
    max_shift: float
    max_reassigned: float

    def tally(
        self,
        number: int,
        trials: Sequence[KMeansTrial],
        points: np.ndarray,
        keys: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial aggregates for pass ``number``: per trial and slot, sums and the highest-``score`` ``point``.

        In sampling passes, the slot is a hash bucket of the point's key, and the score is a random priority weighted
        by squared distance. In later passes, the slot is the index of the nearest proposed centre, and the score is
        the squared distance to it.
        """
        for index, trial in enumerate(trials):
            if trial.settled:
                continue
            slots, sq_dists = 0, np.ones(len(points))
            if trial.proposal:
                slots, sq_dists = nearest_anchors(points, np.array(trial.proposal))
            scores = sq_dists
            reassigned = np.zeros(len(points))
            if number < SAMPLING_PASSES:
                hashes = hash_array(
                    keys
                    ^ np.random.default_rng([trial.seed % 2**32, number]).integers(
                        2**63
                    )
                )
                slots = (hashes % self.candidates).astype(np.intp)
                scores = sq_dists / -np.log(((hashes >> 12) + 0.5) / 2**52)
            elif trial.shift is not None and trial.shift <= self.max_shift:
                reassigned = (
                    nearest_anchors(points, np.array(trial.centres))[0] != slots
                )

            max_scores = np.full(slots.max() + 1, -1.0)
            np.maximum.at(max_scores, slots, scores)
            top_indices = np.flatnonzero(scores == max_scores[slots])
            top_indices = top_indices[np.lexsort(-points[top_indices].T[::-1])]
            used_slots, first_indices = np.unique(slots[top_indices], return_index=True)
            yield pa.record_batch(
                {
                    "trial": np.full(len(used_slots), index, np.int32),
                    "slot": used_slots.astype(np.int32),
                    "members": np.bincount(slots)[used_slots],
                    "newcomers": np.bincount(slots, reassigned)[used_slots].astype(
                        np.int64
                    ),
                    "inertia": np.bincount(slots, sq_dists)[used_slots],
                    "total": as_lists(
                        np.column_stack(
                            [
                                np.bincount(slots, coords)[used_slots]
                                for coords in points.T
                            ]
                        )
                    ),
                    "score": max_scores[used_slots],
                    "point": as_lists(points[top_indices[first_indices]]),
                }
            )

    def advance(
        self, number: int, trials: Sequence[KMeansTrial], totals: pa.Table
    ) -> list[KMeansTrial]:
        """Return the updated trials after pass ``number``, given its ``totals`` aggregated over all points."""
        totals = totals.sort_by("slot")
        trial_stats = [
            (trial, totals.filter(pc.equal(totals["trial"], index)))
            for index, trial in enumerate(trials)
        ]
        if number < SAMPLING_PASSES:
            return [
                _add_sampled_candidates(trial, stats) for trial, stats in trial_stats
            ]
        if number == SAMPLING_PASSES:
            return [
                KMeansTrial(trial.seed, centres, k)
                for k in self.ks
                for trial, stats in trial_stats
                for centres in init_centres(
                    _cluster_means(stats),
                    stats["members"].to_numpy(),
                    k,
                    trial.seed,
                    self.starts,
                )
            ]
        updated_trials = (
            trial if trial.settled else self._iterated(trial, stats)
            for trial, stats in trial_stats
        )
        trials_by_model = groupby(updated_trials, lambda trial: (trial.k, trial.seed))
        return [
            min(group, key=lambda trial: float(f"{trial.inertia:.9g}"))
            for _, group in trials_by_model
        ]

    def _iterated(self, trial: KMeansTrial, stats: pa.Table) -> KMeansTrial:
        """Mark the trial as converged if it is within both tolerances; otherwise apply one Lloyd update."""
        num_points, num_reassigned, inertia = (
            pc.sum(stats[name]).as_py() for name in ("members", "newcomers", "inertia")
        )
        if (
            trial.shift is not None
            and trial.shift <= self.max_shift
            and num_reassigned <= self.max_reassigned * num_points
        ):
            return trial._replace(settled=True)

        means = _cluster_means(stats)
        farthest_points = as_matrix(stats["point"])
        shift = None
        radii = np.linalg.norm(farthest_points - means, axis=1)
        if len(means) < trial.k and radii.max() > _ROUNDING_TOLERANCE:
            means = np.vstack((means, farthest_points[radii.argmax()]))
        elif len(means) == len(trial.proposal):
            shift = float(np.linalg.norm(means - trial.proposal, axis=1).max())
        is_converged = shift is not None and shift <= _ROUNDING_TOLERANCE
        return KMeansTrial(
            trial.seed,
            means.tolist(),
            trial.k,
            trial.proposal,
            inertia,
            shift,
            is_converged,
        )


def _add_sampled_candidates(trial: KMeansTrial, stats: pa.Table) -> KMeansTrial:
    sampled = stats.filter(pc.greater(stats["score"], 0))["point"].to_pylist()
    return trial._replace(
        proposal=np.unique([*trial.proposal, *sampled], axis=0).tolist()
    )


def _cluster_means(stats: pa.Table) -> np.ndarray:
    return as_matrix(stats["total"]) / stats["members"].to_numpy()[:, None]
