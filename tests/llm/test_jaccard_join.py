import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    components,
    apply_random_edits,
    random_text,
    shingle_set,
    texts_table,
    with_clashing_columns,
)
from tillscope.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tillscope.llm.queries import similar_documents
from tillscope.llm.set_segments import Segmentation
from tillscope.llm.tables import read_corpus_table
from tillscope.session import create_local_dataframe


def brute_force_components(texts: dict, percent: int, width: int) -> list[tuple]:
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root)
        for doc_id, root in components(shingle_sets, edges).items()
    )


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize(("percent", "width"), [(85, 4), (80, 5), (60, 1)])
def test_matches_brute_force_near_threshold(large_spark, percent, width):
    rng, texts = random.Random(percent), []
    passage = random_text(rng, 60)
    for length in [*range(1, 40, 2), *range(40, 400, 15)]:
        variants = [
            random_text(rng, length, vocabulary=400)
            + (f" {passage}" if length % 3 == 0 else "")
        ]
        for _ in range(rng.randrange(14)):
            variants.append(
                apply_random_edits(
                    rng,
                    rng.choice(variants),
                    rng.randrange(2 + length * (100 - percent) // (60 * width)),
                )
            )
        texts += [
            *variants[rng.randrange(2) :],
            " ".join(variants[0].split()[: length * percent // 100 + width // 2]),
        ]
    rng.shuffle(texts)
    result_df = jaccard_components(
        texts_table(large_spark, texts), percent / 100, width, block_bytes=2000
    )
    assert rows(result_df) == brute_force_components(
        dict(enumerate(texts)), percent, width
    )


def test_handles_large_near_duplicate_cluster_with_outliers(spark):
    rng = random.Random(5)
    original = random_text(rng, 100)
    texts = [apply_random_edits(rng, original, rng.randrange(6)) for _ in range(400)]
    expected = brute_force_components(dict(enumerate(texts)), 85, 4)
    assert 10 < len({root for _, _, root in expected}) < 200
    assert (
        rows(jaccard_components(texts_table(spark, texts), 0.85, 4, block_bytes=20_000))
        == expected
    )


def test_handles_edge_case_texts_and_exact_threshold(spark):
    rng = random.Random(6)
    long_text = random_text(rng, 60_000)
    boundary_texts = [
        " ".join(f"{prefix}{n}" for n in range(size + 3))
        for prefix, size in zip("aabb", (20, 17, 20, 16))
    ]
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "É",
        "é",
        "x " * 50,
        "x x x x",
    ]
    texts += [long_text, apply_random_edits(rng, long_text, 300), *boundary_texts]
    actual = rows(jaccard_components(texts_table(spark, texts), 0.85, 4))
    assert actual == brute_force_components(dict(enumerate(texts)), 85, 4)
    assert [root for _, _, root in actual] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        8,
        10,
        10,
        12,
        12,
        14,
        15,
    ]


def test_dedup_handles_null_ids_duplicate_ids_and_column_collisions(spark):
    input_rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (2, "A b"),
        (None, "a b"),
        (3, None),
        (4, "c"),
        (4, "d"),
        (5, "e"),
    ]
    docs = with_clashing_columns(
        create_local_dataframe(spark, input_rows, "doc_id bigint, text string"),
        "doc",
        "count",
        "row",
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, None, 3, 4, 5]
    )
    assert drop_near_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("threshold", ["0.1", "0.5", "0.8", "0.85", "0.99", "1"])
def test_compatible_set_sizes_share_a_band_with_enough_segments(threshold):
    segmentation = Segmentation(Fraction(threshold), 5)
    sizes = np.arange(1, 5000)
    max_match_sizes = segmentation.largest_partner(sizes)
    bands = np.searchsorted(segmentation.tops, sizes)
    probes = set(zip(*segmentation.visits(max_match_sizes)[:2]))
    assert all(probe in probes for probe in enumerate(bands))
    assert (
        segmentation.segments(bands) > segmentation.slack(sizes, max_match_sizes)
    ).all()


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    texts = dict(
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert rows(similar_documents(spark, data_dir)) == brute_force_components(
        texts, 85, 4
    )
