"""Brute-force reference implementations for validating the distributed models and estimates."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np


def z_scores(values, fit_values=None):
    """Standardize columns using the population standard deviation. Constant columns become 0."""
    values = np.asarray(values, dtype=float)
    fit_values = values if fit_values is None else np.asarray(fit_values, dtype=float)
    return (values - fit_values.mean(axis=0)) / np.where(
        np.ptp(fit_values, axis=0) > 0, fit_values.std(axis=0), np.inf
    )


def squared_distances(points, centres):
    return np.column_stack(
        [np.square(points - centre).sum(axis=1) for centre in centres]
    )


def nearest_centres(points, centres):
    return squared_distances(points, centres).argmin(axis=1)


def run_lloyd(points, centres, iterations):
    """Run Lloyd's algorithm and return the final centres and the labels used in the last update."""
    for _ in range(iterations):
        labels = nearest_centres(points, centres)
        centres = [
            points[labels == c].mean(axis=0) if c in labels else centres[c]
            for c in range(len(centres))
        ]
    return np.array(centres), labels


def best_inertia(points, k):
    """Return the lowest inertia across multiple k-means++ initializations."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(12):
        centres = [rng.choice(points)]
        while len(centres) < k:
            min_sq_distances = squared_distances(points, centres).min(axis=1)
            centres.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        inertias.append(
            squared_distances(points, run_lloyd(points, centres, 20)[0])
            .min(axis=1)
            .sum()
        )
    return min(inertias)


def assert_is_kmeans(points, labels, k):
    """Assert that the labels form a converged, near-optimal clustering with min(k, distinct points) clusters."""
    labels = np.asarray(labels, dtype=int)
    n_distinct = len(np.unique(points, axis=0))
    assert set(labels) == set(range(min(k, n_distinct)))
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == n_distinct
    means = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(labels.max() + 1)]
    )
    assert (nearest_centres(points, means) == labels).mean() >= 0.99
    assert (
        np.square(points - means[labels]).sum()
        <= 1.25 * best_inertia(points, len(means)) + 1e-9
    )


def mean_distances(points, labels, squared=False):
    """Return each point's mean distance to the other points in each cluster, and the cluster membership mask.

    Clusters are in label order. The distance is NaN when a cluster has no other points.
    """
    membership = np.asarray(labels)[:, None] == np.unique(labels)
    power = 1 if squared else 0.5
    sums = np.array(
        [
            np.square(points - point).sum(axis=1) ** power @ membership
            for point in points
        ]
    )
    other_counts = membership.sum(axis=0) - membership
    return sums / np.where(other_counts > 0, other_counts, np.nan), membership


def silhouettes(points, labels, squared=False):
    distances, membership = mean_distances(points, labels, squared)
    intra_dist = distances[membership]
    inter_dist = np.where(membership, np.inf, distances).min(axis=1)
    return np.nan_to_num(
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist).clip(1e-300)
    )


def adjusted_rand_index(labels_a, labels_b):
    """Compute the adjusted Rand index by comparing every pair of points."""
    pair_indices = np.triu_indices(len(labels_a), 1)
    same_a, same_b = (
        (labels[:, None] == labels)[pair_indices] for labels in (labels_a, labels_b)
    )
    expected_index = same_a.mean() * same_b.mean()
    return ((same_a & same_b).mean() - expected_index) / (
        (same_a.mean() + same_b.mean()) / 2 - expected_index
    )


def principal_axes(values):
    """Return the PCA axes of the standardized values and their explained variance ratios.

    Each axis is a row, oriented so that its largest loading is positive.
    """
    _, singular_values, axes = np.linalg.svd(z_scores(values), full_matrices=False)
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return axes * signs[:, None], singular_values**2 / (singular_values**2).sum()


def itemset_counts(baskets, min_support):
    """Return frequent itemset counts, keyed by sorted tuple, by enumerating every subset of every basket."""
    subsets = (
        combinations(sorted(basket), size)
        for basket in baskets
        for size in range(1, len(basket) + 1)
    )
    counts = Counter(itemset for itemsets in subsets for itemset in itemsets)
    return {
        itemset: n
        for itemset, n in counts.items()
        if n >= Fraction(str(min_support)) * len(baskets)
    }
