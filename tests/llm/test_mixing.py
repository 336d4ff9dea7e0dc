import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    built_in_functions_only,
    documents_table,
    random_text,
    with_clashing_columns,
    words,
)
from tillscope.llm.hypergeometric import hypergeometric
from tillscope.llm.mixing import Mixture, cyclic_weights, named_weights
from tillscope.llm.queries import source_mix
from tillscope.llm.splitting_tree import allocate_shard_quotas
from tillscope.llm.tables import read_corpus_table
from tillscope.session import create_local_dataframe


def reference_targets(sizes: dict, budget: float = 1.5) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    capped, total_target = {}, budget * sum(sizes.values())
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: (total_target - sum(capped.values()))
            * weight
            / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name, share in shares.items()
            if share > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def sum_by_key(pairs) -> dict:
    totals = defaultdict(int)
    for key, value in pairs:
        totals[key] += value
    return totals


def collect_shard_quotas(spark, quotas: list[int], n_shards: int) -> list:
    quotas_df = create_local_dataframe(
        spark, enumerate(quotas), "source_number bigint, quota bigint"
    )
    return allocate_shard_quotas(quotas_df, len(quotas), n_shards, seed=1).collect()


@pytest.mark.parametrize(
    ("total", "marked", "draws"),
    [(20, 7, 12), (10, 9, 8), (5, 5, 3), (0, 0, 0), (900, 1, 30), (900, 400, 450)],
)
def test_samples_follow_hypergeometric_distribution(spark, total, marked, draws):
    sample_col = hypergeometric(
        *(F.lit(n).cast("long") for n in (total, marked, draws)), F.col("id")
    )
    observed_counts = dict(spark.range(40_000).groupBy(sample_col).count().collect())
    for k in range(draws + 1):
        probability = (
            math.comb(marked, k)
            * math.comb(total - marked, draws - k)
            / math.comb(total, draws)
        )
        assert observed_counts.get(k, 0) / 40_000 == pytest.approx(
            probability, abs=0.008
        )


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    sample_col = hypergeometric(
        F.lit(4 * 10**9),
        F.lit(10**9).cast("long"),
        F.lit(10**6).cast("long"),
        F.col("id"),
    )
    mean, stddev = (
        spark.range(400)
        .select(sample_col.alias("n"))
        .agg(F.avg("n"), F.stddev("n"))
        .first()
    )
    assert mean == pytest.approx(250_000, abs=80) and stddev == pytest.approx(
        433, rel=0.12
    )


@pytest.mark.parametrize("shards", [1, 3, 150])
def test_allocation_meets_quotas_with_disjoint_slots_and_balanced_shards(spark, shards):
    quotas = [9000, 0, 1, 4000, 2000]
    allocations = collect_shard_quotas(spark, quotas, shards)
    for source_number, quota in enumerate(quotas):
        slots = [
            row.first + n
            for row in allocations
            if row.source_number == source_number
            for n in range(row.blocks)
        ]
        assert sorted(slots) == list(range(quota))
    shard_sizes = sum_by_key((row.shard, row.blocks) for row in allocations)
    assert (
        sorted(shard_sizes) == list(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    if shards == 150:
        stddev = np.std([row.blocks for row in allocations if row.source_number == 0])
        assert stddev == pytest.approx(math.sqrt(100 * 0.6 * 0.4), rel=0.2)


def test_allocation_handles_skewed_source_quotas(spark):
    quotas = [2000, *(i % 5 for i in range(2000))]
    allocations = collect_shard_quotas(spark, quotas, 300)
    assert sum_by_key((row.source_number, row.blocks) for row in allocations) == {
        n: q for n, q in enumerate(quotas) if q
    }
    assert sum_by_key((row.shard, row.blocks) for row in allocations) == dict.fromkeys(
        range(300), 20
    )


def test_mixture_matches_plan_regardless_of_partitioning(spark, large_spark):
    rng = random.Random(4)
    sources = ["big"] * 6 + ["Z", "é", "b", "b", None]
    rows = [
        (n, random_text(rng, rng.randrange(1, 60)), "en", rng.choice(sources))
        for n in range(900)
    ]
    mixture = Mixture(
        cyclic_weights([3, 1, 2]), budget=1.5, block_words=100, shard_blocks=80
    )
    plan = mixture.plan(documents_table(spark, rows)).collect()
    targets = reference_targets(
        sum_by_key((row[3], len(words(row[1]))) for row in rows)
    )
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sum_by_key(
        (row.source, row.size * len(row.shards)) for row in plan
    ) == pytest.approx(targets, abs=3)

    mixed_df = mixture.apply(documents_table(large_spark, rows[::-1]).repartition(5))
    actual = mixed_df.withColumn("partition", F.spark_partition_id()).collect()
    expected = [
        (row.doc_id, *epoch_shard)
        for row in plan
        for epoch_shard in enumerate(row.shards)
    ]
    assert sorted((row.doc_id, row.epoch, row.shard) for row in actual) == sorted(
        expected
    )
    assert (
        all(row.partition == row.shard for row in actual)
        and len({row.shard for row in actual}) > 3
    )
    assert np.mean([a.source != b.source for a, b in zip(actual, actual[1:])]) > 0.5


def test_handles_edge_case_rows_named_weights_and_column_collisions(spark):
    rows = [
        (None, "a b", None, None),
        (1, None, None, "x"),
        (2, " ", None, "blank"),
        (3, "w " * 300_000, None, "x"),
    ]
    rows += [(4, "c", None, "x")] * 2 + [(5, "unwanted", None, "y")]
    docs = with_clashing_columns(
        documents_table(spark, rows), "doc", "size", "shard", "copies"
    )
    mixture = Mixture(named_weights({None: 1, "x": 1, "blank": 5}), budget=5)
    mixed_df = mixture.apply(docs)
    assert mixed_df.columns == [*docs.columns, "epoch"]
    assert Counter(row.doc_id for row in mixed_df.drop("text").collect()) == {
        None: 2,
        3: 2,
        4: 4,
    }
    assert sorted(len(row.shards) for row in mixture.plan(docs).collect()) == [
        0,
        0,
        0,
        2,
        2,
        2,
        2,
    ]
    assert mixture.apply(docs.limit(0)).collect() == []


def test_query_matches_reference_targets_on_sample_data(spark, data_dir):
    docs = read_corpus_table(spark, data_dir, "documents").collect()
    source_sizes = sum_by_key((doc.source, len(words(doc.text))) for doc in docs)
    with built_in_functions_only():
        targets = reference_targets(source_sizes)
        rows = source_mix(spark, data_dir).collect()
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(
        (doc.doc_id, len(words(doc.text))) for doc in docs
    )
    assert all(
        row.source_size == source_sizes[row.source]
        and row.taken in (0, row.size, 2 * row.size)
        for row in rows
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sum_by_key((row.source, row.taken) for row in rows) == pytest.approx(
        targets, rel=0.03
    )
