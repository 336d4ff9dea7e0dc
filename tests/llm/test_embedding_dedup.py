import math

import numpy as np
import pytest

from tests.llm.corpus import components, with_clashing_columns
from tillscope.llm.embedding_dedup import near_duplicate_vectors
from tillscope.llm.projections import Projections
from tillscope.llm.queries import similar_vectors
from tillscope.llm.tables import read_corpus_table
from tillscope.session import create_local_dataframe

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_components(vectors, labels) -> list[tuple]:
    adjacency = (
        l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93
    ) & np.equal.outer(labels, labels)
    np.fill_diagonal(adjacency, False)
    roots = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def search(spark, vectors, labels, **options) -> list[tuple]:
    df = create_local_dataframe(
        spark, zip(range(len(vectors)), vectors.tolist(), labels), SCHEMA
    )
    return sorted(map(tuple, near_duplicate_vectors(df, **options).collect()))


@pytest.mark.parametrize("sizes", [(40, 300), (3, 64), (3, 65), (1, 1), (0, 5), (5, 0)])
def test_collision_counts_match_query_centred_windows(sizes):
    rng = np.random.default_rng(1)
    projections = Projections(0.93, 0.99, 48, seed=3)
    queries, candidates = (l2_normalize(rng.normal(size=(size, 8))) for size in sizes)
    distances = abs((queries[:, None] - candidates) @ projections.directions(8, 48))
    assert (
        projections.collisions(queries, candidates)
        == (distances <= projections.half_window).sum(axis=2)
    ).all()


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_meets_recall_at_threshold_without_false_positives(spark, recall):
    rng = np.random.default_rng(2)
    anchors = l2_normalize(rng.normal(size=(1500, 48)))
    noise = rng.normal(size=(1500, 48))
    orthogonal = l2_normalize(
        noise - anchors * (anchors * noise).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.930001, 0.929999], [1200, 300])[:, None]
    vectors = np.vstack(
        (anchors, 7 * (cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal))
    )
    degrees = np.array(
        [
            row[1]
            for row in search(spark, vectors, [0] * 3000, recall=recall, block_size=200)
        ]
    )
    assert (
        (degrees[:1500] == degrees[1500:]).all()
        and degrees.max() == 1
        and not degrees[1200:1500].any()
    )
    assert degrees[:1200].mean() >= recall - 2 * math.sqrt(recall * (1 - recall) / 1200)


def test_clusters_larger_than_block_size_count_each_edge_once(large_spark):
    rng = np.random.default_rng(3)
    clustered = np.repeat(rng.normal(size=(43, 32)), [300, 40, 2] + [1] * 40, axis=0)
    clustered += rng.normal(scale=0.02, size=clustered.shape)
    vectors = rng.permutation(
        np.vstack((clustered, clustered[::9], [clustered[0]] * 50))
    )
    labels = rng.choice([0, 0, 0, 1], len(vectors)).tolist()
    assert search(
        large_spark, vectors, labels, block_size=50
    ) == brute_force_components(vectors, labels)


def test_result_is_independent_of_pass_count(spark):
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(60, 32)), 5, axis=0) + rng.normal(
        scale=0.27, size=(300, 32)
    )
    labels = [0] * 200 + [1] * 80 + [2] * 20
    multi_pass, single_pass = (
        search(spark, vectors, labels, block_size=50, trees_per_pass=n)
        for n in (3, 100)
    )
    assert multi_pass == single_pass and sum(row[1] for row in multi_pass) > 300


def test_handles_edge_case_rows(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid * 2)] + [
        (12, [1.0, 1.0], None),
        (13, [1.0, 1.0], None),
    ]
    rows += [
        (20, [1e300, 1e300], 0),
        (21, [1e-300, 1e-300], 0),
        (22, [1.0, 1.0], 0),
        (22, [1.0, 1.0], 0),
    ]
    rows += [(None, [1.0, 1.0], 0), (23, [1.0, 1.0, 0.0], 0)]
    df = with_clashing_columns(
        create_local_dataframe(spark, rows, SCHEMA), "id", "vector", "kept"
    )
    expected = (
        [(n, 0, n, True) for n in range(14)]
        + [(n, 2, 20, n == 20) for n in (20, 21, 22)]
        + [(23, 0, 23, True)]
    )
    assert sorted(map(tuple, near_duplicate_vectors(df).collect())) == expected
    assert near_duplicate_vectors(df.limit(0)).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    _, vectors, labels = zip(
        *read_corpus_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    )
    assert sorted(
        map(tuple, similar_vectors(spark, data_dir).collect())
    ) == brute_force_components(np.array(vectors), labels)
