import random

import pytest

from tests.llm.corpus import components
from tillscope.llm.components import connected_components
from tillscope.session import create_local_dataframe


@pytest.fixture(scope="module")
def small_batches(large_spark):
    """Return a session whose Arrow batches are too small for in-memory contraction alone to resolve the graph."""
    session = large_spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    return session


def test_matches_union_find_on_chain_star_and_random_edges(small_batches):
    rng = random.Random(1)
    chain = rng.sample(range(-30, 30), 60)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(400, 600))]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ] * 2 + [(9999, 9999)]
    rng.shuffle(edges)
    actual = connected_components(
        create_local_dataframe(small_batches, edges, "a bigint, b bigint")
    ).collect()
    nodes = {node for edge in edges if edge[0] != edge[1] for node in edge}
    assert len(actual) == len(nodes)
    assert dict(actual) == components(
        nodes, (edge for edge in edges if edge[0] != edge[1])
    )


def test_empty_graph_has_no_components(spark):
    assert (
        connected_components(
            create_local_dataframe(spark, [], "a bigint, b bigint")
        ).collect()
        == []
    )
